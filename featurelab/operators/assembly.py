"""Feature assembly: joining feature tables onto a label base.

The whole assembly is one lazy plan; nothing is written between steps.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.functions.columns import period_year2

# Columns that identify a row and are never used as features.
IDENTIFIER_COLUMNS = (
    "person_uid",
    "id",
    "puid",
    "career_account",
    "academic_period",
    "profile_academic_period",
)
# Columns whose name contains this pattern are excluded too (unanchored search).
EXCLUDED_NAME_PATTERN = r"person_detail_."

# Candidate join keys, in the order they are tried.
KEY_CANDIDATES = ("person_uid", "academic_period", "course_identification")


def feature_columns(
    df: DataFrame,
    exclude: Sequence[str] = IDENTIFIER_COLUMNS,
    pattern: str | None = EXCLUDED_NAME_PATTERN,
) -> list[str]:
    """Columns of ``df`` in schema order, minus identifiers and names matching ``pattern``."""
    rx = re.compile(pattern) if pattern else None
    return [c for c in df.columns if c not in exclude and not (rx and rx.search(c))]


def join_keys(features: DataFrame, candidates: Sequence[str] = KEY_CANDIDATES) -> list[str]:
    """The candidate keys that the feature table carries."""
    return [k for k in candidates if k in features.columns]


@dataclass(frozen=True)
class DerivedKey:
    """A join on person plus a derived key: ``left_expr(base) == right_expr(features)``.

    The default matches characters 3-4 of the base's period with characters
    3-4 of the feature table's aid year.
    """

    person: str = "person_uid"
    base_col: str = "profile_academic_period"
    feature_col: str = "aid_year"


def auto_key_join(
    base: DataFrame,
    features: DataFrame,
    candidates: Sequence[str] = KEY_CANDIDATES,
    key_alias: Mapping[str, str] | None = None,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Left-join ``features`` on whichever candidate keys it has.

    ``key_alias`` maps a feature key to the base column that holds it (for
    example ``academic_period`` -> ``profile_academic_period``).  Key columns
    appear once.  ``keep`` limits the added columns (default: all non-key
    columns of ``features``).
    """
    keys = join_keys(features, candidates)
    if not keys:
        raise ValueError(f"feature table has none of the keys {list(candidates)}")
    alias = dict(key_alias or {})
    added = list(keep) if keep is not None else [c for c in features.columns if c not in keys]
    if not added:
        raise ValueError("feature table has no feature columns")
    base_keys = [alias.get(k, k) for k in keys]
    missing = [b for b in base_keys if b not in base.columns]
    if missing:
        raise ValueError(f"base lacks join keys {missing}")
    clash = [c for c in added if c in base.columns]
    if clash:
        raise ValueError(f"feature columns already in the base: {clash}")
    right = features.select(
        *[F.col(k).alias(b) for k, b in zip(keys, base_keys)], *[F.col(c) for c in added]
    )
    return base.join(right, base_keys, "left")


def derived_key_join(
    base: DataFrame,
    features: DataFrame,
    on: DerivedKey,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Left-join ``features`` on a person key plus a derived key (see ``DerivedKey``)."""
    added = list(keep) if keep is not None else [c for c in features.columns if c != on.person]
    clash = [c for c in added if c in base.columns]
    if clash:
        raise ValueError(f"feature columns already in the base: {clash}")
    f = features.select(
        F.col(on.person).alias("__fk_person"),
        period_year2(on.feature_col).alias("__fk_year"),
        *[F.col(c) for c in added],
    )
    b = base.withColumn("__bk_year", period_year2(on.base_col))
    cond = (b[on.person] == f["__fk_person"]) & (b["__bk_year"] == f["__fk_year"])
    return b.join(f, cond, "left").drop("__fk_person", "__fk_year", "__bk_year")


@dataclass
class FeatureTable:
    """One feature table of a source group, with an optional derived-key override."""

    name: str
    frame: DataFrame
    override: DerivedKey | None = None
    features: Sequence[str] | None = field(default=None)


def assemble_features(
    base: DataFrame,
    tables: Sequence[FeatureTable],
    key_alias: Mapping[str, str] | None = None,
    base_name: str | None = None,
) -> DataFrame:
    """Left-join each feature table onto the base in order, skipping the base itself.

    Each table contributes ``feature_columns`` of itself (identifiers are never
    features); a table with an override joins by its derived key, others by
    ``auto_key_join``.  Name collisions raise before any join is planned.
    """
    seen = set(base.columns)
    steps = []
    for t in tables:
        if base_name is not None and t.name == base_name:
            continue
        feats = list(t.features) if t.features is not None else feature_columns(t.frame)
        if t.override is None:
            feats = [c for c in feats if c not in KEY_CANDIDATES]
        if not feats:
            raise ValueError(f"feature table {t.name} has no feature columns")
        clash = [c for c in feats if c in seen]
        if clash:
            raise ValueError(f"feature table {t.name} repeats columns {clash}")
        seen.update(feats)
        steps.append((t, feats))

    def step(acc: DataFrame, item) -> DataFrame:
        t, feats = item
        if t.override is not None:
            return derived_key_join(acc, t.frame, t.override, keep=feats)
        return auto_key_join(acc, t.frame, key_alias=key_alias, keep=feats)

    return reduce(step, steps, base)
