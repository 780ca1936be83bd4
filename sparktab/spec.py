"""Declarative description of how raw rows become model features.

A ``FeatureSpec`` names every column the feature operators touch, so the operators stay
schema-generic and dataset-specific names live only in a preset such as ``PASSENGERS``.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class FeatureSpec:
    id_col: str | None
    label_col: str | None
    # column -> (value that encodes to 1, known value that encodes to 0); any other value,
    # NULL included, also encodes to 0
    binary: dict[str, tuple[str, str]] = field(default_factory=dict)
    # column -> ordered (value, code) pairs; unknown values and NULL take ``ordinal_default``
    ordinal: dict[str, tuple[tuple[str, int], ...]] = field(default_factory=dict)
    ordinal_default: int = 0
    # column -> constant used for NULL (and NaN for floating columns)
    fills: dict[str, object] = field(default_factory=dict)
    # derived column -> (summed columns, offset)
    sums: dict[str, tuple[tuple[str, ...], int]] = field(default_factory=dict)
    # derived column -> (source column, value that gives 1)
    flags: dict[str, tuple[str, int]] = field(default_factory=dict)
    # model features in vector order
    features: tuple[str, ...] = ()
    # features whose values are categories (one drift bin per value)
    categorical: tuple[str, ...] = ()

    @property
    def output_columns(self) -> list[str]:
        cols = [self.id_col] if self.id_col else []
        return cols + list(self.features)


# Passenger-survival preset: encodings, constant fills and the nine model features,
# in the order the training pipeline assembles them.
PASSENGERS = FeatureSpec(
    id_col="PassengerId",
    label_col="Survived",
    binary={"Sex": ("male", "female")},
    ordinal={"Embarked": (("S", 0), ("C", 1), ("Q", 2))},
    ordinal_default=0,
    fills={"Age": 28.0, "Fare": 14.0, "SibSp": 0, "Parch": 0, "Pclass": 3, "Embarked": 0},
    sums={"FamilySize": (("SibSp", "Parch"), 1)},
    flags={"IsAlone": ("FamilySize", 1)},
    features=("Pclass", "Sex", "Age", "SibSp", "Parch", "Fare", "Embarked", "FamilySize", "IsAlone"),
    categorical=("Pclass", "Sex", "Embarked", "IsAlone"),
)

# Typed raw passenger columns (the labelled file adds Survived after PassengerId).
RAW_PASSENGER_COLUMNS = (
    ("PassengerId", "bigint"), ("Survived", "int"), ("Pclass", "int"), ("Name", "string"),
    ("Sex", "string"), ("Age", "double"), ("SibSp", "int"), ("Parch", "int"),
    ("Ticket", "string"), ("Fare", "double"), ("Cabin", "string"), ("Embarked", "string"),
)


def raw_types(label_col: str | None = "Survived") -> dict[str, str]:
    """Types of the columns of raw passenger files, whose label may have another name."""
    types = dict(RAW_PASSENGER_COLUMNS)
    label_type = types.pop("Survived")
    return {**types, label_col: label_type} if label_col else types
