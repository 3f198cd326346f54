"""Chat records of many layouts as canonical turns, and turns as training text.

The nested field names of a record, hashed, tell its layout.  Each known
layout has a declarative mapping to turns of a role and a text, so a data set
may mix prompt, instruction and message records.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Messages(NamedTuple):
    """Turns are the entries of a list; ``path`` may lead through several levels."""

    path: str
    role: str
    text: str

    def present(self, record: Column) -> dict[str, Column]:
        """Whether the record has each of the named paths."""
        entries = F.try_variant_get(record, f"$.{self.path}", "array<variant>")
        return {self.path: entries.isNotNull(),
                f"{self.path}.{self.role}": F.exists(entries, lambda e: _field(e, self.role).isNotNull()),
                f"{self.path}.{self.text}": F.exists(entries, lambda e: _field(e, self.text).isNotNull())}

    def turns(self, record: Column) -> Column:
        entries = F.try_variant_get(record, f"$.{self.path}", "array<variant>")
        return F.transform(entries, lambda e: _turn(
            F.try_variant_get(e, f"$.{self.role}", "string"), _text(_field(e, self.text))))


class Fields(NamedTuple):
    """Turns are named fields of the record, in this order; fields without text are left out."""

    parts: tuple[tuple[str, str], ...]  # (role, field)

    def present(self, record: Column) -> dict[str, Column]:
        return {field: _field(record, field).isNotNull() for _, field in self.parts}

    def turns(self, record: Column) -> Column:
        turns = F.array(*[_turn(F.lit(role), _text(_field(record, field))) for role, field in self.parts])
        return F.filter(turns, lambda t: t["text"] != "")


#: Known layouts.
MAPPINGS = (
    Messages("messages", "role", "content"),
    Messages("conversations", "from", "value"),
    Messages("conversation", "role", "text"),
    Fields((("user", "prompt"), ("assistant", "response"))),
    Fields((("user", "prompt"), ("assistant", "completion"))),
    Fields((("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    Fields((("user", "question"), ("assistant", "answer"))),
    Fields((("user", "instruction"), ("assistant", "output"))),
    Fields((("user", "instruction"), ("user", "input"), ("assistant", "output"))),
)
#: Other names of the roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

TURN_START, TEXT_START, TURN_END = "<|turn|>", "<|text|>", "<|end|>"
# Strings that chat templates and tokenizers read as control marks.  The
# first character is matched and the rest is looked ahead at.
_CONTROL = r"<(?=\||/?s>|/?<?/?SYS>|unk>|pad>|mask>)|\[(?=/?INST\]|/?SYSTEM_PROMPT\]|/?TOOL)"


def _turn(role: Column, text: Column) -> Column:
    known = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    role = F.coalesce(role, F.lit(""))
    return F.struct(F.coalesce(F.try_element_at(known, role), role).alias("role"),
                    F.coalesce(text, F.lit("")).alias("text"))


def _field(value: Column, path: str) -> Column:
    return F.try_variant_get(value, f"$.{path}", "variant")


def _text(value: Column) -> Column:
    """A text, or the texts of a list of parts end to end; parts without text add nothing."""
    parts = F.try_variant_get(value, "$", "array<variant>")
    texts = F.transform(parts, lambda part: F.when(
        F.try_variant_get(part, "$", "map<string,variant>").isNull(), F.try_variant_get(part, "$", "string"))
        .otherwise(F.try_variant_get(part, "$.text", "string")))
    return F.when(parts.isNull(), F.try_variant_get(value, "$", "string")).otherwise(F.array_join(texts, ""))


def fingerprint(paths: Column) -> Column:
    """The hash of a list of nested field paths, whatever their order."""
    return F.xxhash64(F.array_join(F.array_sort(F.array_distinct(paths)), "\n"))


def canonical_turns(records: DataFrame, record_col: str = "record", turns_col: str = "turns",
                    mappings: Sequence[Messages | Fields] = MAPPINGS) -> DataFrame:
    """Replace a column of JSON records by their turns, an array of (role, text).

    Every record is mapped by its own fingerprint, so layouts may mix.  It
    covers the paths that some mapping names; further fields make no
    difference.  Null roles and texts become empty, and a text may be a list
    of parts.  Records that are null, no valid JSON or of an unknown layout get
    null turns; an empty list of messages has no field names inside and is
    told by the list's own name.
    """
    # The parser's own limit would turn records with very long texts into nulls.
    record = F.from_json(record_col, "variant", {"maxStringLen": str(2 ** 31 - 1)})
    parsed = records.withColumn("__record", record)
    named = {path: found for m in mappings for path, found in m.present(F.col("__record")).items()}
    paths = F.array_compact(F.array(*[F.when(found, F.lit(path)) for path, found in named.items()]))
    parsed = parsed.withColumn("__layout", fingerprint(paths))
    turns = F.lit(None).cast("array<struct<role:string,text:string>>")
    for mapping in reversed(mappings):
        layouts = [list(mapping.present(F.col("__record")))]
        if isinstance(mapping, Messages):
            layouts.append([mapping.path])
        known = [fingerprint(F.array(*[F.lit(path) for path in layout])) for layout in layouts]
        turns = F.when(F.col("__layout").isin(known), mapping.turns(F.col("__record"))).otherwise(turns)
    return parsed.withColumn(turns_col, turns).drop("__record", "__layout", *(
        [record_col] if record_col != turns_col else []))


def escape(text: Column) -> Column:
    """Break up control strings with a backslash and double the backslashes that were there."""
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), f"({_CONTROL})", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def format_turns(chats: DataFrame, turns_col: str = "turns", trained_role: str = "assistant") -> DataFrame:
    """Add ``formatted``, the training text, and ``loss``, its character ranges to train on.

    The ranges cover the texts of the trained role and none of the marks.
    Null turns count as no turns.
    """
    turns = F.coalesce(turns_col, F.array().cast("array<struct<role:string,text:string>>"))
    parts = F.transform(turns, lambda t: F.struct(
        F.concat(F.lit(TURN_START), escape(t["role"]), F.lit(TEXT_START)).alias("head"),
        escape(t["text"]).alias("body"), (t["role"] == trained_role).alias("trained")))
    pieces = F.transform("__parts", lambda p: F.concat(p["head"], p["body"], F.lit(TURN_END)))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("loss"))

    def step(acc: Column, part: Column) -> Column:
        low = acc["at"] + F.length(part["head"])
        high = low + F.length(part["body"])
        span = F.array(F.struct(low.alias("start"), high.alias("end")))
        return F.struct((high + len(TURN_END)).alias("at"),
                        F.when(part["trained"], F.concat(acc["loss"], span)).otherwise(acc["loss"]).alias("loss"))
    return (chats.withColumn("__parts", parts)
            .withColumn("formatted", F.array_join(pieces, ""))
            .withColumn("loss", F.aggregate("__parts", start, step, lambda acc: acc["loss"]))
            .drop("__parts"))


def read_turns(formatted: str = "formatted") -> Column:
    """The turns that a training text was made from."""
    ended = F.split(formatted, r"<\|end\|>")
    return F.transform(F.slice(ended, 1, F.size(ended) - 1), lambda part: F.struct(
        unescape(F.substring_index(F.substring(part, len(TURN_START) + 1, 2 ** 31 - 1), TEXT_START, 1)).alias("role"),
        unescape(F.substring_index(part, TEXT_START, -1)).alias("text")))


def trained_text(formatted: str = "formatted", loss: str = "loss") -> Column:
    """The original text under the loss ranges."""
    return F.array_join(F.transform(loss, lambda s: unescape(
        F.substring(F.col(formatted), s["start"] + 1, s["end"] - s["start"]))), "")


def chat_digests(records: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Format chat records (``id_col``, ``record``) and read them back from the training text.

    Returns per record the number of turns, a digest of roles and texts, the
    length and digest of the text under the loss ranges, and the length of the
    training text.
    """
    formatted = format_turns(canonical_turns(records))
    back = formatted.select(id_col, "formatted", read_turns().alias("turns"), trained_text().alias("trained"))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        id_col, F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
