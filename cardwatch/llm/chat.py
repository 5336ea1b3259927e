"""Chat formatting: records of any known layout become turns, and turns become marked text with a loss mask.

The layout of a record is recognised by its fingerprint, a hash of its nested field paths.  Each fingerprint
selects a declarative mapping that says where roles and texts are.  Everything is Spark SQL.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURNS = "array<struct<role:string,text:string>>"
# Role names of common layouts and the canonical ones that they stand for.
ROLES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


@dataclass(frozen=True)
class Layout:
    """Where the turns are: rows of a table (key and order), a list with role and text, or a field for each role."""

    rows: tuple[str, str] | None = None
    turns: str | None = None
    role: str = "role"
    text: str = "content"
    fields: tuple[tuple[str, str], ...] = ()

    def paths(self) -> list[str]:
        if self.rows:
            return [*self.rows, self.role, self.text]
        if self.turns:
            return [self.turns, f"{self.turns}[].{self.role}", f"{self.turns}[].{self.text}"]
        return [field for _, field in self.fields]


LAYOUTS = [
    Layout(rows=("conv_id", "turn"), text="text"),
    Layout(turns="messages"), Layout(turns="messages", text="text"), Layout(turns="conversation"),
    Layout(turns="conversations", role="from", text="value"),
    Layout(fields=(("user", "prompt"), ("assistant", "completion"))), Layout(fields=(("user", "prompt"), ("assistant", "response"))),
    Layout(fields=(("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    Layout(fields=(("user", "question"), ("assistant", "answer"))), Layout(fields=(("user", "instruction"), ("assistant", "output"))),
    Layout(fields=(("user", "instruction"), ("user", "input"), ("assistant", "output"))),
]
KNOWN_PATHS = sorted({path for layout in LAYOUTS for path in layout.paths()})


def fingerprint(paths: Iterable[str]) -> str:
    """Hash of the field paths that some layout uses; other fields of a record don't count."""
    return hashlib.sha256(",".join(sorted(set(paths) & set(KNOWN_PATHS))).encode()).hexdigest()


BY_FINGERPRINT = {fingerprint(layout.paths()): layout for layout in LAYOUTS}


def field_paths(kind: T.DataType, prefix: str = "") -> list[str]:
    """The nested field paths of a schema; ``[]`` stands for the elements of an array."""
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{prefix}[]")
    if isinstance(kind, T.StructType):
        start = f"{prefix}." if prefix else ""
        return [p for f in kind.fields for p in (start + f.name, *field_paths(f.dataType, start + f.name))]
    return []


def json_fingerprint(record: Column) -> Column:
    """The fingerprint of one JSON object, whose lists are judged by their first elements."""
    keys = F.json_object_keys(record)
    inner = F.transform(keys, lambda k: F.transform(
        F.coalesce(F.json_object_keys(F.call_function("get_json_object", record, F.concat(F.lit("$['"), k, F.lit("'][0]")))), F.array().cast("array<string>")),
        lambda f: F.concat(k, F.lit("[]."), f)))
    known = F.array_intersect(F.concat(keys, F.flatten(inner)), F.array(*map(F.lit, KNOWN_PATHS)))
    return F.sha2(F.array_join(F.array_sort(known), ","), 256)


def _turn(role: Column, text: Column) -> Column:
    names = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    return F.struct(F.coalesce(names[role], role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _mapped(layout: Layout, value: Callable[[str], Column]) -> Column:
    """Turns of a record with lists or role fields; ``value`` gives a top-level field."""
    if layout.turns:
        return F.transform(value(layout.turns), lambda t: _turn(t[layout.role], t[layout.text]))
    return F.filter(F.array(*[_turn(F.lit(role), value(field)) for role, field in layout.fields]), lambda t: t["text"] != "")


def turns_of_json(records: DataFrame, column: str = "record") -> DataFrame:
    """Add ``turns`` to JSON records of mixed layouts, each by the mapping that its fingerprint selects.

    Null, broken and unknown records get null.  A null text in a list is an empty text; null and empty
    role fields make no turn.
    """
    mark, turns = json_fingerprint(F.col(column)), F.lit(None).cast(TURNS)
    for known, layout in BY_FINGERPRINT.items():
        if layout.rows:
            continue
        schema = (f"`{layout.turns}` array<struct<`{layout.role}`:string,`{layout.text}`:string>>" if layout.turns
                  else ", ".join(f"`{field}` string" for _, field in layout.fields))
        parsed = F.from_json(column, schema)
        turns = F.when(mark == known, _mapped(layout, parsed.getField)).otherwise(turns)
    return records.withColumn("turns", turns)


def turns_of_table(records: DataFrame) -> DataFrame:
    """Turns of a table whose schema has a known fingerprint.

    Tables with a row for each turn give conv_id and turns, ordered by turn, then role and text; a conversation
    is one row of the result, whatever its length.  Other tables keep their columns and get ``turns``.
    Role names become canonical; null roles and texts become empty ones.  An unknown schema is an error.
    """
    layout = BY_FINGERPRINT.get(fingerprint(field_paths(records.schema)))
    if layout is None:
        raise ValueError(f"no mapping for a table with the fields {', '.join(field_paths(records.schema))}")
    if not layout.rows:
        return records.withColumn("turns", _mapped(layout, F.col))
    key, order = layout.rows
    row = F.struct(F.col(order).alias("place"), _turn(F.col(layout.role), F.col(layout.text)).alias("turn"))
    return records.groupBy(F.col(key).alias("conv_id")).agg(F.sort_array(F.collect_list(row))["turn"].alias("turns"))


# A turn reads <turn>role, a line end, the text, </turn> and a line end.  A text that holds such a mark gets a
# backslash after the mark's first character; one that already has backslashes there gets one more.
_END = "</turn>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)(/?turn)", r"<\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)(/?turn)", "<$1$2")


def _role_mark(role: Column) -> Column:
    for plain, coded in (("%", "%25"), ("\n", "%0A"), ("<", "%3C")):
        role = F.replace(role, F.lit(plain), F.lit(coded))
    return role


def _role_of(mark: Column) -> Column:
    for plain, coded in (("<", "%3C"), ("\n", "%0A"), ("%", "%25")):
        mark = F.replace(mark, F.lit(coded), F.lit(plain))
    return mark


def formatted(conversations: DataFrame) -> DataFrame:
    """Replace ``turns`` by ``segments``: stretches of the formatted text in order, each with its loss mask.

    Only the texts of assistant turns are under the mask, not their marks.
    """
    def pieces(t: Column) -> Column:
        return F.array(F.struct(F.concat(F.lit("<turn>"), _role_mark(t["role"]), F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
                       F.struct(escape(t["text"]).alias("text"), (t["role"] == "assistant").alias("loss")),
                       F.struct(F.lit(_END).alias("text"), F.lit(False).alias("loss")))

    return conversations.withColumn("segments", F.flatten(F.transform("turns", pieces))).drop("turns")


def formatted_text(segments: Column) -> Column:
    """The whole text that a model is shown."""
    return F.array_join(segments["text"], "")


def loss_text(segments: Column) -> Column:
    """What a model is trained to say: the text under the loss mask, without escapes."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def parsed_turns(text: Column) -> Column:
    """The turns of a formatted text."""
    bodies = F.transform(F.filter(F.split(text, _END, -1), lambda x: x != ""), lambda x: F.substr(x, F.lit(len("<turn>") + 1)))
    return F.transform(bodies, lambda x: F.struct(
        _role_of(F.substring_index(x, "\n", 1)).alias("role"), unescape(F.substr(x, F.instr(x, "\n") + 1)).alias("text")))


def format_report(records: DataFrame) -> DataFrame:
    """Format a table of turns and read the result back: turns, text under the loss mask and size of each conversation."""
    text = formatted(turns_of_table(records)).select(
        "conv_id", formatted_text(F.col("segments")).alias("text"), loss_text(F.col("segments")).alias("loss"))
    read = text.select("*", parsed_turns(F.col("text")).alias("turns"))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(listed, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"))
