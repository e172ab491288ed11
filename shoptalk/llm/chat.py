"""Bring conversations of different layouts into one chat format.

A record's *schema fingerprint* is a hash of the nested field paths that it
fills, such as ``messages[].role``, as the records' schema has them.  Fields that
no layout mentions don't count.  The fingerprint selects a declarative
mapping from those fields to turns.  Turns are then written with a template
that marks each one, and the text under the loss mask is what the assistant
says.  Strings that a tokenizer could take for control tokens are escaped
inside texts by a backslash after their first character, which reading back
removes.

Null texts and null roles count as empty.  A record whose fields match no
layout has null turns and a null format, and stays.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from shoptalk.llm.common import bind

START, END = "<|im_start|>", "<|im_end|>\n"
#: What may follow "<" or "[" in a control string of a common chat template.
_CONTROL = r"(\||/?s>|/?INST\]|</?SYS>>)"


@dataclass(frozen=True)
class Said:
    """One turn taken from a single field, which may lie in structs (``data.prompt``)."""

    role: str
    path: str
    optional: bool = False


@dataclass(frozen=True)
class Each:
    """A turn for every element of a list of structs."""

    path: str
    role: str
    text: str
    roles: dict[str, str] = field(default_factory=dict, hash=False)


Layout = Sequence[Said] | Each

LAYOUTS: dict[str, Layout] = {
    "prompt": (Said("system", "system", optional=True), Said("user", "prompt"), Said("assistant", "response")),
    "instruction": (
        Said("system", "system", optional=True),
        Said("user", "instruction"),
        Said("user", "input", optional=True),
        Said("assistant", "output"),
    ),
    "messages": Each("messages", "role", "content"),
    "shared": Each("conversations", "from", "value", {"human": "user", "gpt": "assistant"}),
}


def _paths(layout: Layout) -> list[tuple[str, ...]]:
    """Every set of field paths that a record of this layout can fill."""
    if isinstance(layout, Each):
        return [(f"{layout.path}[].{layout.role}", f"{layout.path}[].{layout.text}")]
    must = [t.path for t in layout if not t.optional]
    may = [t.path for t in layout if t.optional]
    return [(*must, *some) for n in range(len(may) + 1) for some in combinations(may, n)]


def _hash(paths: Column) -> Column:
    return F.xxhash64(F.array_join(F.array_sort(paths), ","))


def _has(schema: DataType, path: str) -> bool:
    """Whether a schema has the field at ``path``."""
    for name in path.split("."):
        if not isinstance(schema, StructType) or name.removesuffix("[]") not in schema.fieldNames():
            return False
        schema = schema[name.removesuffix("[]")].dataType
        if name.endswith("[]"):
            if not isinstance(schema, ArrayType):
                return False
            schema = schema.elementType
    return True


def _at(record: Column, path: str) -> Column:
    for name in path.split("."):
        record = record[name]
    return record


def _fitting(schema: StructType, layouts: dict[str, Layout]) -> list[tuple[Layout, tuple[str, ...]]]:
    """The layouts that records of a schema can have, with the paths they fill."""
    return [(x, paths) for x in layouts.values() for paths in _paths(x) if all(_has(schema, p) for p in paths)]


def schema_fingerprint(record: Column, schema: StructType, layouts: dict[str, Layout] = LAYOUTS) -> Column:
    """Hash of the paths that ``record`` fills, among those that any layout uses.

    A field of list elements counts as filled if the list is there.  Where layouts
    name their fields differently in the same list, it takes an element that has it.
    """
    known = sorted({p for layout in layouts.values() for paths in _paths(layout) for p in paths if _has(schema, p)})
    lists = [layout.path for layout, _ in _fitting(schema, layouts) if isinstance(layout, Each)]

    def filled(path: str) -> Column:
        where, inside, name = path.partition("[].")
        if inside and lists.count(where) > 1:
            return F.exists(_at(record, where), lambda x: _at(x, name).isNotNull())
        return _at(record, where).isNotNull()

    return _hash(F.array_compact(F.array(*[F.when(filled(p), F.lit(p)) for p in known]).cast("array<string>")))


def _turn(role: Column, text: Column) -> Column:
    empty = F.lit("")
    return F.struct(F.coalesce(role, empty).alias("role"), F.coalesce(text, empty).alias("text"))


def _turns(record: Column, layout: Layout, paths: Sequence[str]) -> Column:
    if isinstance(layout, Each):

        def turn(x: Column) -> Column:
            role = _at(x, layout.role)
            for name, canonical in layout.roles.items():
                role = F.when(_at(x, layout.role) == name, canonical).otherwise(role)
            return _turn(role, _at(x, layout.text))

        return F.transform(_at(record, layout.path), turn)
    return F.array(*[_turn(F.lit(t.role), _at(record, t.path)) for t in layout if t.path in paths])


def canonical_turns(record: Column, schema: StructType, layouts: dict[str, Layout] = LAYOUTS) -> Column:
    """``array<struct<role, text>>`` by the mapping that the record's fingerprint selects."""

    def chosen(key: Column) -> Column:
        cases = F.when(F.lit(False), F.lit(None).cast("array<struct<role:string,text:string>>"))
        for layout, paths in _fitting(schema, layouts):
            cases = cases.when(key == _hash(F.array(*[F.lit(p) for p in paths])), _turns(record, layout, paths))
        return cases

    return bind(schema_fingerprint(record, schema, layouts), chosen)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def _one_line(role: Column) -> Column:
    """A role without line feeds; :func:`_role_again` gives it back."""
    return F.replace(F.replace(role, F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n"))


def _role_again(line: Column) -> Column:
    return F.replace(F.replace(line, F.lit("\\n"), F.lit("\n")), F.lit("\\s"), F.lit("\\"))


def format_turns(turns: Column) -> Column:
    """``struct<formatted, loss>``; ``loss`` has the start and length of each assistant text."""

    def head(turn: Column) -> Column:
        return F.concat(F.lit(START), escape(_one_line(turn["role"])), F.lit("\n"))

    parts = F.transform(
        turns,
        lambda t: F.struct(
            head(t).alias("head"), escape(t["text"]).alias("text"), (t["role"] == "assistant").alias("loss")
        ),
    )

    def written(p: Column) -> Column:
        formatted = F.array_join(F.transform(p, lambda x: F.concat(x["head"], x["text"], F.lit(END))), "")
        begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

        def step(state: Column, x: Column) -> Column:
            start = state["at"] + F.length(x["head"])
            span = F.array(F.struct(start.alias("start"), F.length(x["text"]).alias("length")))
            return F.struct(
                (start + F.length(x["text"]) + len(END)).alias("at"),
                F.when(x["loss"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
            )

        return F.struct(formatted.alias("formatted"), F.aggregate(p, begin, step)["spans"].alias("loss"))

    return bind(parts, written)


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as :func:`format_turns` got them."""
    parts = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda part: part != "")

    def turn(part: Column) -> Column:
        role = F.substring_index(F.substr(part, F.lit(len(START) + 1)), "\n", 1)
        return F.struct(
            _role_again(unescape(role)).alias("role"),
            unescape(F.substr(part, F.length(role) + len(START) + 2)).alias("text"),
        )

    return F.transform(parts, turn)


def loss_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(
        F.transform(loss, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"]))), ""
    )


def format_chats(records: DataFrame, layouts: dict[str, Layout] = LAYOUTS) -> DataFrame:
    """``records`` with ``formatted`` and ``loss``; columns of these names are replaced."""
    record = F.struct(*[F.col(f"`{c}`") for c in records.columns])
    done = records.select(
        record.alias("_record"),
        bind(record, lambda r: format_turns(canonical_turns(r, records.schema, layouts))).alias("_out"),
    )
    kept = [F.col(f"_record.`{c}`").alias(c) for c in records.columns if c.lower() not in ("formatted", "loss")]
    return done.select(*kept, "_out.formatted", "_out.loss")


def chat_digest(formatted: DataFrame, key: str) -> DataFrame:
    """What reading the formatted conversations back gives: turns and loss text as digests."""
    read = formatted.select(
        key,
        "formatted",
        read_turns(F.col("formatted")).alias("turns"),
        loss_text(F.col("formatted"), F.col("loss")).alias("loss_text"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        key,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
