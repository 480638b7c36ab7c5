"""Chat conversations of typed content parts as training text with a loss mask."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Strings that a chat tokenizer reads as control tokens, this template's own first.
CONTROLS = ("<|turn|>", "<|body|>", "<|end|>", "<|image|>", "<|audio|>", "<|document|>",
            "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
PART = "struct<type: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>"
FORMATTED = ("formatted string, loss_spans array<struct<start: int, end: int>>, "
             "attachments array<struct<at: int, type: string, ref: string, tokens: int>>, attachment_tokens long")
PATCH_PIXELS = 28
AUDIO_TOKENS_PER_SECOND = 25
TOKENS_PER_PAGE = 256

_PLAIN = re.compile("|".join(rf"{re.escape(c[0])}(\\*){re.escape(c[1:])}" for c in CONTROLS))
_ESCAPED = re.compile("|".join(rf"{re.escape(c[0])}\\(\\*){re.escape(c[1:])}" for c in CONTROLS))


def escape(text: str) -> str:
    """Put one more backslash after the first character of every control string, escaped ones included."""
    return _PLAIN.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub(lambda m: m[0][0] + m[0][2:], text)


@dataclass
class PartVisitor:
    """Flattens content parts in order: text is escaped, anything else leaves a placeholder.

    Adjacent text parts are escaped as one text, since a control string may stretch over them.

    Each attachment is recorded with its place in the text and the number of tokens that
    its placeholder expands to in a model's input.
    """

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    unwritten: str = ""
    attachments: list[dict] = field(default_factory=list)

    def write(self, text: str = "") -> None:
        """Add ``text`` as it is, behind the text parts seen before it."""
        for piece in (escape(self.unwritten), text):
            self.pieces.append(piece)
            self.length += len(piece)
        self.unwritten = ""

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['type']}", self.visit_text)(part)

    def visit_text(self, part: dict) -> None:
        self.unwritten += part.get("text") or ""

    def visit_image(self, part: dict) -> None:
        across, down = (-(-int(part.get(side) or PATCH_PIXELS) // PATCH_PIXELS) for side in ("width", "height"))
        self.attach(part, across * down)

    def visit_audio(self, part: dict) -> None:
        self.attach(part, max(1, round((part.get("seconds") or 0) * AUDIO_TOKENS_PER_SECOND)))

    def visit_document(self, part: dict) -> None:
        self.attach(part, max(1, int(part.get("pages") or 1)) * TOKENS_PER_PAGE)

    def attach(self, part: dict, tokens: int) -> None:
        self.write()
        self.attachments.append({"at": self.length, "type": part["type"], "ref": part.get("ref"), "tokens": tokens})
        self.write(f"<|{part['type']}|>")


def format_turns(turns: list[tuple[str, list[dict]]]) -> tuple[str, list[dict], list[dict], int]:
    """Text, loss spans, attachments and attachment tokens of (role, parts) turns.

    The loss falls on what assistants say and on nothing between.
    """
    out, spans = PartVisitor(), []
    for role, parts in turns:
        out.write(f"<|turn|>{escape(role)}<|body|>")
        start = out.length
        for part in parts:
            out.visit(part)
        out.write()
        if role == "assistant":
            spans.append({"start": start, "end": out.length})
        out.write("<|end|>")
    return "".join(out.pieces), spans, out.attachments, sum(a["tokens"] for a in out.attachments)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn of a formatted conversation, unescaped; placeholders stay in the text."""
    turns = [turn.partition("<|body|>") for turn in formatted.split("<|turn|>")[1:]]
    return [(unescape(role), unescape(body.removesuffix("<|end|>"))) for role, _, body in turns]


def format_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation of ``rows`` (conv_id, turn, role, parts): conv_id and the columns of FORMATTED.

    ``parts`` is an array of PART; null or unknown types count as text.  Turns come in
    order of turn, ties by role and then content; null roles and texts are empty, null
    turns come first.  Rows without a conv_id form one conversation.
    """

    @F.pandas_udf(FORMATTED)
    def formatted(conversations: pd.Series) -> pd.DataFrame:
        made = [format_turns([(t["role"] or "", [dict(p) for p in t["parts"]] if t["parts"] is not None else [])
                              for t in turns]) for turns in conversations]
        return pd.DataFrame(made, columns=["formatted", "loss_spans", "attachments", "attachment_tokens"])

    parts = F.transform(F.col("parts"), lambda p: p.withField("type", F.coalesce(p["type"], F.lit("text"))))
    turns = F.sort_array(F.collect_list(F.struct("turn", "role", parts.alias("parts"))))
    return rows.groupBy("conv_id").agg(turns.alias("turns")).select("conv_id", formatted("turns").alias("made")).select(
        "conv_id", "made.*")


def text_parts(text: str) -> F.Column:
    """A plain text column as a list of one text part."""
    return F.array(F.struct(F.lit("text").alias("type"), F.col(text).alias("text"))).cast(
        "array<struct<type: string, text: string>>")
