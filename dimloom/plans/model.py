"""Build dimensions and facts from a table of column mappings instead of hand-written code.

A model has one row per target column:

- ``target_table``, ``target_column`` and ``data_type`` say what is built;
- ``source_table``, ``source_column`` and ``rule`` say from what. The source of
  a target's first key column drives it: each of its rows is a candidate. Other
  sources are found by the columns in ``match``, which both sides share, and
  give their greatest row (NULLs last) or NULLs;
- ``is_key`` marks the grain, ``position`` orders the stored columns. A column
  without a position is not stored and only helps to choose;
- ``pick`` (``1 desc``, ``2 asc``) says which row stays for each grain. Columns
  without it follow in model order, descending, NULLs last.

Two rules look values up. ``hash_lookup`` gives the hash key of the dimension in
``lookup`` for a natural key, or NULL if the dimension lacks it. ``history_lookup``
takes the value in effect on a date: ``source_column`` names the value, start and
end, the last ``match`` column is the date, and ``lookup`` may turn the value into
that dimension's hash key. Targets are built in the order that lookups ask for.

The model is a few rows of configuration and is read on the driver; the data
itself is only ever transformed by Spark.
"""

from __future__ import annotations

import csv
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, fields
from functools import partial
from graphlib import TopologicalSorter
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

from dimloom.functions import (
    cast_date,
    clean_initcap,
    clean_lower,
    clean_trim,
    clean_trim_lower,
    clean_trim_upper,
    clean_upper,
    coalesce_zero,
    date_key,
    hash_key,
    hash_key_composite,
    parse_decimal_text,
)
from dimloom.operators.asof import attach_latest_in_effect
from dimloom.operators.dedup import keep_first
from dimloom.operators.joins import join_hash_expression


@dataclass(frozen=True)
class ColumnMapping:
    """One row of a model; every value is text, as in the file."""

    target_table: str
    target_column: str
    source_table: str
    source_column: str
    rule: str
    data_type: str
    is_key: str = ""
    position: str = ""
    match: str = ""
    lookup: str = ""
    pick: str = ""

    @property
    def source_columns(self) -> list[str]:
        return _names(self.source_column)

    @property
    def match_columns(self) -> list[str]:
        return _names(self.match)

    @property
    def key(self) -> bool:
        return self.is_key.strip().lower() in ("true", "1", "yes")

    @property
    def order(self) -> tuple:
        """Place in the model: stored columns by position, then the others by name."""
        return (not self.position, int(self.position or 0), self.target_column)


def _names(text: str) -> list[str]:
    return [name.strip() for name in text.split(",") if name.strip()]


def _net(cols: list[Column], types: list[DataType], to: str) -> Column:
    return (cols[0].try_cast(to) - cols[1].try_cast(to)).try_cast(to)


# Rule name -> function of (source columns, their types, target type).
RULES: dict[str, Callable[[list[Column], list[DataType], str], Column]] = {
    "copy": lambda cols, types, to: cols[0].cast(to),
    "hash": lambda cols, types, to: hash_key(cols[0]) if len(cols) == 1 else hash_key_composite(*cols),
    "trim": lambda cols, types, to: clean_trim(cols[0]),
    "upper": lambda cols, types, to: clean_upper(cols[0]),
    "lower": lambda cols, types, to: clean_lower(cols[0]),
    "initcap": lambda cols, types, to: clean_initcap(cols[0]),
    "trim_upper": lambda cols, types, to: clean_trim_upper(cols[0]),
    "trim_lower": lambda cols, types, to: clean_trim_lower(cols[0]),
    "date": lambda cols, types, to: cast_date(cols[0], types[0]),
    "date_key": lambda cols, types, to: date_key(cast_date(cols[0], types[0])),
    "decimal": lambda cols, types, to: cols[0].try_cast(to),
    "hours_or_zero": lambda cols, types, to: parse_decimal_text(cols[0]).try_cast(to),
    "net": _net,
}
LOOKUPS = ("hash_lookup", "history_lookup")


def read_model(path: str | None = None) -> list[ColumnMapping]:
    """The model in the headed CSV file at ``path``, by default the warehouse's own, shipped with the package."""
    if path is None:
        text = resources.files("dimloom.plans").joinpath("warehouse_model.csv").read_text(encoding="utf-8")
    else:
        with open(path, encoding="utf-8", newline="") as file:
            text = file.read()
    return [ColumnMapping(**row) for row in csv.DictReader(text.splitlines())]


def model_from_table(model: DataFrame) -> list[ColumnMapping]:
    """The model held in a table with the columns of :class:`ColumnMapping`; NULLs count as empty."""
    known = [f.name for f in fields(ColumnMapping) if f.name in model.columns]
    texts = [F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in known]
    return [ColumnMapping(**row.asDict()) for row in model.select(*texts).collect()]


def _rows_of(model: Iterable[ColumnMapping], target: str) -> list[ColumnMapping]:
    rows = sorted((m for m in model if m.target_table == target), key=lambda m: m.order)
    if not rows:
        raise ValueError(f"the model has no columns for {target!r}")
    for row in rows:
        if row.rule not in RULES and row.rule not in LOOKUPS:
            raise ValueError(f"unknown rule {row.rule!r} for {target}.{row.target_column}")
    return rows


def _driver(rows: Sequence[ColumnMapping]) -> str:
    """The source whose rows are the target's candidates."""
    return next((row for row in rows if row.key), rows[0]).source_table


def build_order(model: Iterable[ColumnMapping]) -> list[str]:
    """All targets, each after those that its lookups need; the order of the model's rows doesn't matter."""
    needs: dict[str, set[str]] = {}
    for row in sorted(model, key=lambda m: (m.target_table, m.order)):
        needs.setdefault(row.target_table, set()).update(_names(row.lookup))
    if missing := set().union(*needs.values()) - set(needs):
        raise ValueError(f"lookups in targets that the model lacks: {sorted(missing)}")
    return list(TopologicalSorter(needs).static_order())


def _value(row: ColumnMapping, source: DataFrame) -> Column:
    cols = [F.col(name) for name in row.source_columns]
    return RULES[row.rule](cols, [source.schema[name].dataType for name in row.source_columns], row.data_type)


def _shared(source: DataFrame, name: str) -> Column:
    """A column to match on: points in time meet by calendar day."""
    kind = source.schema[name].dataType
    return F.to_date(name) if isinstance(kind, DateType | TimestampType | TimestampNTZType) else F.col(name)


def _greatest(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """One row per key with the greatest combination of ``columns``, combined before the shuffle."""
    if not columns:
        return df.select(*keys).distinct()
    best = df.groupBy(*keys).agg(F.max(F.struct(*columns)).alias("__best"))
    return best.select(*keys, *[f"__best.{c}" for c in columns])


def _picks(rows: Sequence[ColumnMapping]) -> list[tuple[ColumnMapping, bool]]:
    """Non-key columns in the order in which they choose a row, and whether the smallest comes first."""
    first = sorted((row for row in rows if row.pick), key=lambda row: int(row.pick.split()[0]))
    rest = [row for row in rows if not row.pick and not row.key]
    return [(row, row.pick.lower().endswith("asc")) for row in [*first, *rest]]


def dimension_keys(model: Iterable[ColumnMapping], sources: Mapping[str, DataFrame], target: str) -> DataFrame:
    """The hash key of every row of dimension ``target``, without building its other columns."""
    key = next(row for row in _rows_of(model, target) if row.key)
    source = sources[key.source_table]
    return source.select(_value(key, source).alias(key.target_column)).dropna().distinct()


def build_from_model(model: Iterable[ColumnMapping], sources: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Build ``target`` from its mapping rows over ``sources``.

    The driving source is first reduced to one row for each combination of
    values that keys, matches and lookups need, so a busy key is combined in
    every map task, and lookups see few rows.
    """
    model = list(model)
    rows = _rows_of(model, target)
    driver = _driver(rows)
    base = sources[driver]
    own = [row for row in rows if row.source_table == driver and row.rule not in LOOKUPS]
    looked_up = [row for row in rows if row.rule == "hash_lookup"]
    matched = dict.fromkeys(name for row in rows for name in row.match_columns)
    picks = _picks(rows)
    smallest = {row for row, ascending in picks if ascending}

    fixed = {row.target_column: _value(row, base) for row in own if row.key or row in smallest}
    fixed |= {f"__match_{name}": _shared(base, name) for name in matched}
    fixed |= {f"__natural_{row.target_column}": F.col(row.source_columns[0]) for row in looked_up}
    chosen = {row.target_column: _value(row, base) for row, _ in picks if row in own and row not in smallest}
    out = _greatest(base.select(*[c.alias(name) for name, c in (fixed | chosen).items()]), list(fixed), list(chosen))

    others = dict.fromkeys(r.source_table for r in rows if r.source_table != driver and r.rule not in LOOKUPS)
    for name in others:
        found = [row for row in rows if row.source_table == name and row.rule not in LOOKUPS]
        keys = found[0].match_columns
        if not keys or any(row.match_columns != keys for row in found):
            raise ValueError(f"the columns that {target!r} takes from {name!r} need one and the same match")
        out = _attach(out, sources.get(name), found, keys)
    for row in rows:
        if row.rule == "history_lookup":
            out = _attach_in_effect(out, sources.get(row.source_table), row)
    for row in rows:
        if row.lookup:
            natural = f"__natural_{row.target_column}"
            keys = dimension_keys(model, sources, row.lookup)
            found = keys.select(F.col(keys.columns[0]).alias(row.target_column))
            out = join_hash_expression(out, found, natural, row.target_column)

    zeros = {r.target_column: coalesce_zero(r.target_column, r.data_type) for r in rows if r.rule.endswith("_or_zero")}
    out = out.withColumns(zeros) if zeros else out
    grain = [row.target_column for row in rows if row.key]
    if grain and (set(fixed) != set(grain) or looked_up):
        order = [
            F.col(row.target_column).asc_nulls_last() if ascending else F.col(row.target_column).desc_nulls_last()
            for row, ascending in picks
        ]
        out = keep_first(out, grain, order)
    return out.select(*[F.col(row.target_column).cast(row.data_type) for row in rows if row.position])


def _attach(out: DataFrame, source: DataFrame | None, rows: list[ColumnMapping], keys: list[str]) -> DataFrame:
    """Add the greatest row of another source for each match; NULLs without one, or without the source."""
    columns = [row.target_column for row in rows]
    if source is None:
        return out.withColumns({row.target_column: F.lit(None).cast(row.data_type) for row in rows})
    names = [f"__match_{key}" for key in keys]
    side = source.select(
        *[_shared(source, key).alias(name) for key, name in zip(keys, names)],
        *[_value(row, source).alias(row.target_column) for row in rows],
    ).dropna(subset=names)
    return out.join(_greatest(side, names, columns), names, "left")


def _attach_in_effect(out: DataFrame, source: DataFrame | None, row: ColumnMapping) -> DataFrame:
    """Add the value that history holds on the day of each row."""
    name = f"__natural_{row.target_column}" if row.lookup else row.target_column
    if source is None:
        return out.withColumn(name, F.lit(None).cast("string"))
    (*keys, day), (value, start, *end) = row.match_columns, row.source_columns
    if len(keys) != 1:
        raise ValueError(f"{row.target_table}.{row.target_column} needs one key and a date to match on")
    as_date = partial(_date_of, source)
    history = source.select(
        F.col(keys[0]).alias(f"__match_{keys[0]}"),
        as_date(start).alias("__start"),
        (as_date(end[0]) if end else F.lit(None).cast("date")).alias("__end"),
        F.col(value).alias(name),
    )
    return attach_latest_in_effect(out, history, f"__match_{keys[0]}", f"__match_{day}", "__start", "__end", [name])


def _date_of(source: DataFrame, name: str) -> Column:
    return cast_date(F.col(name), source.schema[name].dataType)


def build_warehouse(model: Iterable[ColumnMapping], sources: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Every target of ``model`` whose driving source exists, in the order that their lookups ask for."""
    model = list(model)
    found = {}
    for target in build_order(model):
        if sources.get(_driver(_rows_of(model, target))) is not None:
            found[target] = build_from_model(model, sources, target)
    return found
