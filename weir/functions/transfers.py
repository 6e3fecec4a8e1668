"""File-transfer completion messages: JSON parsing, key normalisation, summaries.

Messages are parsed into Spark's VARIANT type.  Keys are matched after turning
snake_case into camelCase at any depth (a run of underscores counts as one), so
``src_hostname`` and ``srcHostname`` name the same field.  JSON kinds are checked
exactly with ``schema_of_variant``: a hostname must be a JSON string and a size a
JSON integer; anything else is treated as absent.  All of it is built-in column
expressions, so the same parse serves the batch job and the stream.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weir.session import setting

_ON_INVALID = ("fail", "drop", "flag")


def camel_key(key: Column) -> Column:
    """snake_case to camelCase: split on runs of underscores, capitalise later parts."""
    parts = F.split(key, "_+")
    return F.array_join(
        F.transform(
            parts,
            lambda p, i: F.when(i == 0, p).otherwise(F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))),
        ),
        "",
    )


def camel_name(name: str) -> str:
    """The same rule as ``camel_key`` for a Python string."""
    parts = name.split("_")
    head, rest = parts[0], [p for p in parts[1:] if p]
    return head + "".join(p[:1].upper() + p[1:] for p in rest)


def members(obj: Column) -> Column:
    """An object's members as an array of (k, v) with camelCase keys, null unless an object.

    Keys are normalised once per object, so later lookups are plain comparisons.
    """
    entries = F.map_entries(F.try_variant_get(obj, "$", "map<string,variant>"))
    return F.transform(entries, lambda e: F.struct(camel_key(e["key"]).alias("k"), e["value"].alias("v")))


def lookup(members_col: Column, name: str) -> Column:
    """The value (a variant) of the member called ``name`` (camelCase), or null."""
    return F.get(F.filter(members_col, lambda e: e["k"] == F.lit(name)), 0)["v"]


def member(obj: Column, name: str) -> Column:
    """The value of the object member whose camelCase key is ``name``."""
    return lookup(members(obj), name)


def snake_name(name: str) -> str:
    """camelCase to snake_case: ``srcHostname`` -> ``src_hostname``."""
    return re.sub(r"([A-Z])", lambda m: "_" + m.group(1).lower(), name)


def spellings(name: str) -> list[str]:
    """Every mix of snake_case and camelCase joints, snake_case first: ``a_b_c``, ``a_bC``, ``aB_c``, ``aBC``."""
    first, *rest = re.split(r"(?=[A-Z])", name)
    joints = itertools.product(*[(f"_{part.lower()}", part) for part in rest])
    return ["".join((first, *parts)) for parts in joints]


# A key can camelise to a name without being one of the spellings above only if it has a run of underscores, an underscore before a
# capital, or a trailing underscore; text without these needs no key listing.
UNUSUAL_KEYS = r'__|_[A-Z]|_"'


class PathReader:
    """Reads values at paths of camelCase member names from one parsed document.

    Every mix of snake_case and camelCase joints is tried as direct variant paths.
    Only when none is present, and ``unusual`` (when given) is true, are the keys
    of each object on the way normalised; ``coalesce`` and ``when`` stop early,
    so that costly lookup runs only for unusual spellings.  The normalised
    members of each object are built once and shared by all paths through it.
    """

    def __init__(self, doc: Column, unusual: Column | None = None):
        self.doc, self.unusual = doc, unusual
        self._members: dict[tuple[str, ...], Column] = {(): members(doc)}

    def _members_at(self, prefix: tuple[str, ...]) -> Column:
        if prefix not in self._members:
            parent = self._members_at(prefix[:-1])
            self._members[prefix] = members(lookup(parent, prefix[-1]))
        return self._members[prefix]

    def value(self, *names: str) -> Column:
        # snake_case first: the usual spelling, so coalesce mostly stops there.
        paths = itertools.product(*map(spellings, names))
        direct = [F.try_variant_get(self.doc, "$." + ".".join(parts), "variant") for parts in paths]
        general = lookup(self._members_at(tuple(names[:-1])), names[-1])
        if self.unusual is not None:
            general = F.when(self.unusual, general)
        return F.coalesce(*direct, general)


def path_value(doc: Column, *names: str, unusual: Column | None = None) -> Column:
    """The value (a variant) at a path of camelCase member names, or null."""
    return PathReader(doc, unusual).value(*names)


def json_string(v: Column) -> Column:
    """The text of a JSON string value, null for any other kind."""
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def json_integer(v: Column) -> Column:
    """A JSON integer as bigint, null for any other kind (fractions, strings, ...)."""
    return F.when(F.schema_of_variant(v) == "BIGINT", F.variant_get(v, "$", "bigint"))


def parse_transfers(
    df: DataFrame,
    column: str = "value",
    on_invalid: str = "flag",
    keep: tuple[str, ...] = ("partition", "offset"),
    extra: Mapping[str, tuple[str, str]] | None = None,
) -> DataFrame:
    """Typed columns of transfer messages held as UTF-8 bytes or text.

    Adds ``valid``, ``src_hostname``, ``dst_hostname``, ``filesize`` (0 unless a
    JSON integer), ``job_state`` and ``error_message``; the five are null on
    invalid rows.  A message is valid when it is a JSON object whose ``data``
    object holds both hostnames as JSON strings.  ``on_invalid``: ``flag`` keeps
    invalid rows, ``drop`` removes them, ``fail`` raises on the first one.
    ``extra`` adds columns: output name to (camelCase key in ``data``, kind), kind
    ``integer`` or ``string``; a value of another JSON kind is null.
    """
    if on_invalid not in _ON_INVALID:
        raise ValueError(f"on_invalid must be one of {_ON_INVALID}")
    # The document is parsed once in its own projection; every field is then
    # read from the parsed variant.
    text = F.col(column).cast("string")
    with setting(df.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"):  # the last value counts
        docs = df.select(*keep, F.try_parse_json(text).alias("_doc"), text.rlike(UNUSUAL_KEYS).alias("_unusual"))
    doc, unusual = F.col("_doc"), F.col("_unusual")
    fields = {
        "_src": ("string", ("data", "srcHostname")),
        "_dst": ("string", ("data", "dstHostname")),
        "_size": ("integer", ("data", "fileMetadata", "filesize")),
        "_state": ("string", ("data", "jobState")),
        "_error": ("string", ("data", "tErrorMessage")),
        **{f"_x_{name}": (kind, ("data", key)) for name, (key, kind) in (extra or {}).items()},
    }
    # Variant values first, kind checks in the next projection: each lookup is
    # evaluated once even though a check reads its value twice.
    reader = PathReader(doc, unusual)
    values = docs.select(*keep, *[reader.value(*path).alias(f"{c}_v") for c, (_, path) in fields.items()])
    parsed = values.select(
        *keep,
        *[
            (json_integer if kind == "integer" else json_string)(F.col(f"{c}_v")).alias(c)
            for c, (kind, _) in fields.items()
        ],
    ).withColumn("_size", F.coalesce(F.col("_size"), F.lit(0).cast("long")))
    valid = F.col("_src").isNotNull() & F.col("_dst").isNotNull()
    if on_invalid == "fail":
        valid = F.when(valid, F.lit(True)).otherwise(F.raise_error(F.lit("invalid transfer message")))
    out = parsed.withColumn("valid", valid)
    out = out.select(
        *keep,
        "valid",
        F.when(F.col("valid"), F.col("_src")).alias("src_hostname"),
        F.when(F.col("valid"), F.col("_dst")).alias("dst_hostname"),
        F.when(F.col("valid"), F.col("_size")).alias("filesize"),
        F.when(F.col("valid"), F.col("_state")).alias("job_state"),
        F.when(F.col("valid"), F.col("_error")).alias("error_message"),
        *[F.when(F.col("valid"), F.col(f"_x_{name}")).alias(name) for name in (extra or {})],
    )
    if on_invalid == "drop":
        out = out.where(F.col("valid"))
    return out


def summary_line(src: Column, dst: Column, size: Column) -> Column:
    """'From: <src>; To: <dst>; Size: <n>' for one transfer."""
    return F.format_string("From: %s; To: %s; Size: %d", src, dst, size)


def summarize_transfers(parsed: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """One summary line per valid parsed transfer."""
    return parsed.where(F.col("valid")).select(
        *keep, summary_line(F.col("src_hostname"), F.col("dst_hostname"), F.col("filesize")).alias("summary")
    )


def with_size(df: DataFrame, path: str = "fileMetadata.filesize", name: str = "size") -> DataFrame:
    """Add an optional nested size, or 0 where it (or its parent struct) is absent."""
    return df.withColumn(name, F.coalesce(F.col(path), F.lit(0).cast("long")))


# Schema-level renaming of struct fields, for typed (non-variant) DataFrames.


def _rename_type(dt: T.DataType, fn) -> T.DataType:
    if isinstance(dt, T.StructType):
        names = [fn(f.name) for f in dt.fields]
        if len(set(names)) != len(names):
            raise ValueError(f"renaming would make field names collide: {names}")
        return T.StructType(
            [T.StructField(n, _rename_type(f.dataType, fn), f.nullable, f.metadata) for n, f in zip(names, dt.fields)]
        )
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_rename_type(dt.elementType, fn), dt.containsNull)
    if isinstance(dt, T.MapType):
        return T.MapType(dt.keyType, _rename_type(dt.valueType, fn), dt.valueContainsNull)
    return dt


def rename_fields(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename struct fields at any depth (and top-level columns) by exact name.

    Implemented as a cast to the same type with new names, which Spark resolves
    by position: no data is rewritten.
    """
    return _recast(df, lambda n: mapping.get(n, n))


def camelize_fields(df: DataFrame) -> DataFrame:
    """Turn snake_case names into camelCase at every depth; collisions raise."""
    return _recast(df, camel_name)


def _recast(df: DataFrame, fn) -> DataFrame:
    names = [fn(f.name) for f in df.schema.fields]
    if len(set(names)) != len(names):
        raise ValueError(f"renaming would make column names collide: {names}")
    cols = []
    for f, n in zip(df.schema.fields, names):
        new_type = _rename_type(f.dataType, fn)
        c = F.col(f"`{f.name}`")
        cols.append((c.cast(new_type) if new_type != f.dataType else c).alias(n))
    return df.select(*cols)
