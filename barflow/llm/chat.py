"""Conversations as training text: a template of turns, a state machine for their order, and a loss flag per segment."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How turns are marked, which roles are learned, and which role may follow which state."""

    opening: str = "<|turn|>"
    closing: str = "<|end|>"
    #: Strings that mean something to a model or a tokenizer and so must not stand in a text as they are.
    controls: tuple[str, ...] = ("<|turn|>", "<|end|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
                                 "<|im_start|>", "<|im_end|>", "<|startoftext|>", "<|endoftext|>")
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})


def _pattern(template: Template, backslashes: str) -> str:
    heads = "".join(sorted({re.escape(c[0]) for c in template.controls}))
    tails = "|".join(re.escape(c[1:]) for c in template.controls)
    return rf"([{heads}]){backslashes}({tails})"


def escaped(text: Column, template: Template) -> Column:
    """Put a backslash behind the first character of each control string; those already escaped get one more."""
    return F.regexp_replace(text, _pattern(template, r"(\\*)"), r"$1\\$2$3")


def unescaped(text: Column, template: Template) -> Column:
    """Undo ``escaped``."""
    return F.regexp_replace(text, _pattern(template, r"\\(\\*)"), "$1$2$3")


def _final_state(turns: Column, template: Template) -> Column:
    moves = F.create_map(*(F.lit(x) for state, roles in template.follows.items() for role in roles
                           for x in (f"{state}>{role}", role)))
    return F.aggregate(turns, F.lit("start"), lambda state, turn: F.coalesce(
        F.try_element_at(moves, F.concat(state, F.lit(">"), turn["role"])), F.lit("invalid")))


def formatted(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """Each conversation as ``segments``: pieces of text in order, each with a flag whether it counts for the loss.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns stand in the order of ``turn``; rows of the
    same turn, repeated ones too, in that of role and text.  A null role or text is an empty one; rows without a
    ``conv_id`` form one conversation.  Also returns ``n_turns`` and ``valid``: whether the roles follow each other as the
    template allows.  Conversations of a wrong order are formatted all the same, so the caller can decide.
    """
    empty = F.lit("")
    turns = F.array_sort(F.collect_list(F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))))
    grouped = conversations.groupBy("conv_id").agg(turns.alias("turns"))

    def segments(turn: Column) -> Column:
        role = F.replace(F.replace(turn["role"], F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
        return F.array(
            F.struct(F.concat(F.lit(template.opening), escaped(role, template), F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
            F.struct(escaped(turn["text"], template).alias("text"), turn["role"].isin(*template.learned).alias("loss")),
            F.struct(F.lit(template.closing + "\n").alias("text"), F.lit(False).alias("loss")))

    return grouped.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                          (_final_state(F.col("turns"), template) != "invalid").alias("valid"),
                          F.flatten(F.transform("turns", segments)).alias("segments"))


def read_back(chats: DataFrame, template: Template = Template()) -> DataFrame:
    """Parse formatted conversations again: ``turns`` (role and text), ``learned`` (all text under the loss flag), ``n_chars``; ``valid`` stays."""
    whole = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    marked = F.split(whole, re.escape(template.closing + "\n").replace("\\\n", "\n"))

    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, "\n", 1)
        role = unescaped(F.substr(head, F.lit(len(template.opening) + 1)), template)
        return F.struct(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")).alias("role"),
                        unescaped(F.substr(piece, F.char_length(head) + 2), template).alias("text"))

    flagged = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"], template))
    return chats.select("conv_id", F.transform(F.slice(marked, 1, F.size(marked) - 1), turn).alias("turns"),
                        F.array_join(flagged, "").alias("learned"), F.char_length(whole).cast("long").alias("n_chars"), "valid")


def format_digests(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """Checksums of what formatting kept, taken from its output: all turns, the text that counts for the loss, and whether the order is valid."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(formatted(conversations, template), template).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.col("n_chars").alias("formatted_chars"), "valid")
