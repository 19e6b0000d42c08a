"""Manifest ingestion checked against a plain-Python parser, the resumable
ingest against the batch one, and parameter loading against SQL."""

import csv
import os
import re

import duckdb
import pytest
NUMERIC = {"PassengerId": int, "Survived": int, "Pclass": int, "Age": float, "SibSp": int, "Parch": int, "Fare": float}


def _raw(base):
    con = duckdb.connect()
    return con.execute(f"SELECT file_id, line_no, line FROM '{base}/manifest_lines.parquet'").fetchall()


def test_inputs_with_like_names_have_folders_of_their_own(spark):
    from steerage.session import stable_dir

    keys = ["/data/a-b", "/data/a_b", "/x" + "/long" * 60, "/y" + "/long" * 60]
    assert len({stable_dir(spark, "job", key) for key in keys}) == len(keys)
