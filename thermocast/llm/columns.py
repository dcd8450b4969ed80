"""Helpers that several operators share: column names that cannot clash, and tables kept between passes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from thermocast.session import run_dir, shared_dir, short_lived_shuffles


def fresh(df: DataFrame, *names: str) -> list[str]:
    """Each name, lengthened with underscores until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        out.append(name)
    return out


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` less the columns that an operator is about to add under these names."""
    gone = {n.lower() for n in names}
    return df.select(*[df[f"`{c}`"] for c in df.columns if c.lower() not in gone])


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once into the cluster's shared folder, where a lost executor can't take it along."""
    shared_dir(df.sparkSession)
    with short_lived_shuffles(df.sparkSession):
        return df.select("*").checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Like ``kept``, as a Parquet table: smaller for many rows of numbers."""
    path = run_dir(df.sparkSession, name)
    with short_lived_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
