"""Conversations as training text, in a chat format whose control strings no message can forge.

Each turn becomes ``<s>[INST] role [/INST]text</s>``.  Control strings inside roles
and texts get a backslash after their first character (and one more, if they have
some already), which reading back removes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.templates import compile_template

CONTROL = ("<s>", "</s>", "[INST]", "[/INST]")
TEMPLATE = (
    "{% for turn in turns %}<s>[INST] {{ turn.role | escape }} [/INST]"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}</s>{% endfor %}")
TURN = re.compile(r"<s>\[INST\] (.*?) \[/INST\](.*?)</s>", re.DOTALL)
FORMATTED = ("conv_id bigint, formatted string, "
             "generated array<struct<begin: bigint, end: bigint>>")

_PLAIN = re.compile("|".join(rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in CONTROL))
_ESCAPED = re.compile("|".join(rf"(?<={re.escape(c[0])})\\(?=\\*{re.escape(c[1:])})" for c in CONTROL))


def escape(text: str) -> str:
    return _PLAIN.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub("", text)


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """One row for each conversation: conv_id, ``formatted`` text and the ``generated`` spans.

    ``turns`` has conv_id, turn, role and text.  Turns are taken in order of turn,
    then role and text, so repeated turns all appear; null roles and texts count as
    empty, and turns without conv_id form one conversation.  ``generated`` gives the
    parts, in characters, that a model is trained to write.
    """
    empty = F.lit("")
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text")))).alias("turns"))

    def render(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fill = compile_template(template, {"escape": escape})
        for frame in frames:
            done = [fill(turns=[t if isinstance(t, dict) else t.asDict() for t in turns]) for turns in frame["turns"]]
            yield pd.DataFrame({"conv_id": frame["conv_id"].astype("Int64"), "formatted": [d.text for d in done],
                                "generated": [[{"begin": a, "end": b} for a, b in d.generated] for d in done]})

    return whole.mapInPandas(render, FORMATTED)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation, as they were."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def read_generated(formatted: str, spans: Sequence) -> str:
    """The text that a model is trained to write, as it was."""
    return "".join(unescape(formatted[s["begin"]:s["end"]]) for s in spans)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of formatted conversations as read back: for checking that formatting lost nothing."""

    @F.pandas_udf("n_turns bigint, turns string, loss string")
    def read(formatted: pd.Series, generated: pd.Series) -> pd.DataFrame:
        read_back = [read_turns(f) for f in formatted]
        return pd.DataFrame({
            "n_turns": [len(r) for r in read_back],
            "turns": ["".join(f"{role}\n{text}\n" for role, text in r) for r in read_back],
            "loss": [read_generated(f, g) for f, g in zip(formatted, generated)]})

    back = format_conversations(turns).withColumn("back", read("formatted", "generated"))
    return back.select(
        "conv_id", "back.n_turns", F.sha2("back.turns", 256).alias("turns_sha256"),
        F.length("back.loss").cast("long").alias("loss_chars"), F.sha2("back.loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
