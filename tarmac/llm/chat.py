"""Formatting of conversations in mixed layouts as marked-up training text.

Collections store conversations in different shapes: a list of messages, a prompt with its response, an
instruction with its output. The shape of each JSON record is recognised by a hash of its nested field paths,
whatever the values. Each known shape has one declarative mapping to canonical turns (role, text).

Turns are written as ``<|im_start|>role<|im_sep|>text<|im_end|>``. Control strings inside roles and texts, of
this template and of other common ones, get a backslash after their first character; those that already have
backslashes there get one more, so the escape can be undone exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: What follows the first character (and any backslashes) of a control string: ``<|``, ``</s>``, ``[INST]``, ``<<SYS>>``.
CONTROL_REST = r"(\||/?s>|/?INST\]|</?SYS>>)"

_message = lambda role, text: F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
_said = lambda role, text: _message(F.lit(role), text)
_listed = lambda turns, role, text: F.transform(turns, lambda x: _message(x[role], x[text]))

#: Per layout: its field paths in alphabetical order, the schema to read it with, and its turns.
LAYOUTS = {
    "messages": ("<messages<<content, role>>>", "messages array<struct<role: string, content: string>>",
                 lambda r: _listed(r.messages, "role", "content")),
    "conversations": ("<conversations<<from, value>>>", "conversations array<struct<`from`: string, value: string>>",
                      lambda r: _listed(r.conversations, "from", "value")),
    "prompt": ("<prompt, response>", "prompt string, response string",
               lambda r: F.array(_said("user", r.prompt), _said("assistant", r.response))),
    "instruction": ("<instruction, output>", "instruction string, output string",
                    lambda r: F.array(_said("user", r.instruction), _said("assistant", r.output))),
    "instruction with input": (
        "<input, instruction, output>", "instruction string, input string, output string",
        lambda r: F.array(_said("user", F.concat_ws("\n\n", r.instruction, r.input)), _said("assistant", r.output))),
    "system prompt": (
        "<prompt, response, system>", "system string, prompt string, response string",
        lambda r: F.array(_said("system", r.system), _said("user", r.prompt), _said("assistant", r.response))),
}


def field_paths(record: Column) -> Column:
    """The nested field names of a JSON record without its values and their types; null if it is not JSON."""
    schema = F.schema_of_variant(F.try_parse_json(record))
    return F.regexp_replace(F.regexp_replace(schema, r": (?!OBJECT|ARRAY)[A-Z]+(\([0-9,]*\))?", ""), ": |OBJECT|ARRAY", "")


def escaped(text: Column) -> Column:
    """``text`` without any intact control string."""
    return F.regexp_replace(text, rf"([<\[])(\\*){CONTROL_REST}", r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """Undoes ``escaped``."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*){CONTROL_REST}", "$1$2$3")


def canonical_turns(records: DataFrame, record: str = "record") -> DataFrame:
    """Adds ``layout``, the name of the recognised layout, and ``turns``, an array of (role, text).

    Both are null for records that are null, not JSON or in no known layout. Missing texts are empty.
    """
    shape = records.withColumn("_shape", F.xxhash64(field_paths(F.col(record))))
    layout, turns = F.lit(None).cast("string"), F.lit(None).cast("array<struct<role: string, text: string>>")
    for name, (paths, schema, mapping) in LAYOUTS.items():
        fits = F.col("_shape") == F.xxhash64(F.lit(paths))
        layout = F.when(fits, F.lit(name)).otherwise(layout)
        turns = F.when(fits, mapping(F.from_json(record, schema))).otherwise(turns)
    return shape.withColumns({"layout": layout, "turns": turns}).drop("_shape")


def format_conversations(records: DataFrame, record: str = "record", learn_from: str = "assistant") -> DataFrame:
    """Adds to JSON records the ``formatted`` text and its ``loss_spans``.

    ``loss_spans`` lists (start, length), in characters from 0, of the texts said by ``learn_from``: the part
    of the output that a model is trained to produce. Also adds ``layout`` and ``turns``; where these are null
    (see ``canonical_turns``), so are the others. Other columns stay; repeated rows are formatted separately.
    """
    parts = canonical_turns(records, record).withColumn(
        "_parts",
        F.transform("turns", lambda t: F.struct(
            F.concat(F.lit(START), escaped(t.role), F.lit(SEPARATOR)).alias("head"),
            escaped(t.text).alias("body"),
            (t.role == learn_from).alias("learn"),
        )),
    )
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start: int, length: int>>)").alias("spans"))

    def add(done: Column, part: Column) -> Column:
        begin = done.at + F.length(part["head"])
        span = F.struct(begin.alias("start"), F.length(part["body"]).alias("length"))
        return F.struct(
            (begin + F.length(part["body"]) + len(END)).alias("at"),
            F.when(part["learn"], F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"),
        )

    return parts.withColumns({
        "formatted": F.array_join(F.transform("_parts", lambda p: F.concat(p["head"], p["body"], F.lit(END))), ""),
        "loss_spans": F.aggregate("_parts", start, add, lambda done: done["spans"]),
    }).drop("_parts")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) written in a formatted text."""
    turns = F.split(formatted, rf"<\|im_end\|>", -1)
    return F.transform(
        F.slice(turns, 1, F.size(turns) - 1),
        lambda t: F.struct(
            unescaped(F.substr(F.substring_index(t, SEPARATOR, 1), F.lit(len(START) + 1))).alias("role"),
            unescaped(F.substring_index(t, SEPARATOR, -1)).alias("text"),
        ),
    )


def read_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, unescaped, in order."""
    return F.transform(loss_spans, lambda s: unescaped(F.substr(formatted, s.start + 1, s.length)))
