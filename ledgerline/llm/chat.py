"""Chat transcripts in a marked-up template, checked by parsing every turn back."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"

# turn := TURN_START role LF text TURN_END LF.  Inside role and text, "<|" is written with a backslash in between.
_MARK = re.compile(r"<(\\*)\|")
_ESCAPED_MARK = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(r"<\|im_start\|>([^\n<]*(?:<(?!\|)[^\n<]*)*)\n([^<]*(?:<(?!\|)[^<]*)*)<\|im_end\|>\n")


def escape(text: str) -> str:
    """Put one more backslash into everything that reads as a mark, so that no mark remains."""
    return _MARK.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED_MARK.sub(r"<\1|", text)


def escape_role(role: str) -> str:
    """A role ends at its line feed, so line feeds inside it are written as backslash n."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def render(role: str, text: str) -> str:
    return f"{TURN_START}{role}\n{text}{TURN_END}\n"


def parse(rendered: str) -> list[tuple[str, str]] | None:
    """The (role, text) turns of a transcript, or None if it is not one.

    A bare mark inside a role or text is refused: a tokenizer would read it as a control token.
    """
    turns, at = [], 0
    while at < len(rendered):
        turn = _TURN.match(rendered, at)
        if not turn:
            return None
        turns.append((unescape_role(turn[1]), unescape(turn[2])))
        at = turn.end()
    return turns


def format_turn(role, text) -> str:
    """Render a turn and parse it back; escape what conflicts with the grammar until the same turn returns."""
    role, text = role or "", text or ""
    for own_role, own_text in ((role, text), (role, escape(text)), (escape_role(role), escape(text))):
        rendered = render(own_role, own_text)
        if parse(rendered) == [(role, text)]:
            return rendered
    raise ValueError("a turn does not survive its own grammar")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One formatted segment per turn; a conversation's segments in order are its transcript.

    Returns conv_id, turn, formatted, and loss_start and loss_end: the range of
    characters in ``formatted`` on which a model is trained, the text of an
    assistant turn (0 and 0 for others).  Missing roles and texts count as
    empty.  Turns are formatted one by one, so no conversation is gathered.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            formatted = [format_turn(role, text) for role, text in zip(batch["role"], batch["text"])]
            trained = [role == TRAINED_ROLE for role in batch["role"]]
            yield pd.DataFrame({
                "conv_id": batch["conv_id"], "turn": batch["turn"], "formatted": formatted,
                "loss_start": [f.index("\n") + 1 if t else 0 for f, t in zip(formatted, trained)],
                "loss_end": [len(f) - len(TURN_END) - 1 if t else 0 for f, t in zip(formatted, trained)]})

    kinds = {name: turns.schema[name].dataType.simpleString() for name in ("conv_id", "turn")}
    return turns.select("conv_id", "turn", "role", "text").mapInPandas(
        run, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, formatted string, loss_start int, loss_end int")


def read_back(formatted: DataFrame) -> DataFrame:
    """Per conversation, what its transcript holds when parsed again, as counts and digests.

    Segments are sorted by turn (equal turns by content) within tasks and
    hashed as they pass, so a conversation of any length needs constant memory.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, done = None, []
        for batch in batches:
            for conv, segment, start, end in zip(batch["conv"], batch["formatted"], batch["loss_start"],
                                                 batch["loss_end"]):
                if current is None or conv != current[0]:
                    if current:
                        done.append(_summary(current))
                    current = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in parse(segment):
                    current[1] += 1
                    current[2].update(f"{role}\n{text}\n".encode())
                trained = unescape(segment[start:end])
                current[3] += len(trained)
                current[4].update(trained.encode())
                current[5] += len(segment)
            if done:
                yield pd.DataFrame(done, columns=columns)
                done = []
        if current:
            yield pd.DataFrame([_summary(current)], columns=columns)

    columns = ["conv", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kind = formatted.schema["conv_id"].dataType.simpleString()
    # A missing conv_id is a conversation of its own; text keeps it apart from every number.
    rows = formatted.withColumn("conv", F.coalesce(F.col("conv_id").cast("string"), F.lit("")))
    found = rows.repartition("conv").sortWithinPartitions("conv", "turn", "formatted") \
        .select("conv", "formatted", "loss_start", "loss_end").mapInPandas(
            run, "conv string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                 "formatted_chars long")
    return found.select(F.when(F.col("conv") != "", F.col("conv")).cast(kind).alias("conv_id"), *columns[1:])


def _summary(state: list) -> tuple:
    conv, turns, turns_hash, chars, loss_hash, length = state
    return conv, turns, turns_hash.hexdigest(), chars, loss_hash.hexdigest(), length
