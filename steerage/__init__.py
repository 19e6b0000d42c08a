"""steerage: prepare passenger tables and train, tune, score and ensemble
binary classifiers on them with PySpark.

Sub-packages:

* ``sources``   - table readers, manifest CSV ingestion, tuned-parameter
  documents and prediction writers.
* ``functions`` - column expressions (titles, decks, logits, losses).
* ``operators`` - DataFrame operators: imputation, encoding, splits, audits,
  score and trial analytics, and the three model families.
* ``plans``     - end-to-end jobs that read the tables from a folder and
  return one DataFrame each.
* ``streaming`` - Structured Streaming versions of the score vote, the trial
  leaderboard, the early-stopping monitor and manifest ingestion.
"""

__version__ = "0.1.0"
