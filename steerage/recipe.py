"""The passenger recipe: table names, column names and feature roles.

Operators take column names as parameters; this module is the one place that
names the passenger columns, so other tables can reuse the operators.
"""

LABELLED = "labelled_passengers"
UNLABELLED = "unlabelled_passengers"

ID = "PassengerId"
LABEL = "Survived"
PART = "part"
TRAIN = "train"
PREDICT = "predict"

# Raw passenger columns in table order; the unlabelled table lacks Survived.
RAW_COLUMNS = (
    "PassengerId", "Survived", "Pclass", "Name", "Sex", "Age", "SibSp", "Parch",
    "Ticket", "Fare", "Cabin", "Embarked",
)
NUMBER_COLUMNS = ("PassengerId", "Survived", "Pclass", "Age", "SibSp", "Parch", "Fare")
TEXT_COLUMNS = ("Name", "Sex", "Ticket", "Cabin", "Embarked")

# Model features: four numeric, then five categorical, in model input order.
NUMERIC_FEATURES = ("Age", "Fare", "FamilySize", "IsAlone")
CATEGORICAL_FEATURES = ("Pclass", "Sex", "Embarked", "Title", "Deck")
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES

PREPARED_COLUMNS = (ID, PART, LABEL) + FEATURES

# Model families, in the order their labels are reported.
FAMILIES = ("ft_transformer", "lightgbm", "logistic_regression")
