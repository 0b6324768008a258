"""Repairs of broken export rows, as array expressions over each line's fields.

The export has known kinds of damage: records split over two lines, a stray
empty field in one cover page, surplus trailing tabs, empty fields inserted
before last-name columns, and US-style dates.  Each repair is a rule with
parameters; the presets below are the ones the export needs.  Repairs only
touch rows whose shape shows the damage, so clean rows pass unchanged, and
the higher-order functions run only on rows that a cheap width test selects.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import mdy_to_iso


@dataclass(frozen=True)
class StitchRule:
    """A record split after ``head`` fields: the next line holds ``tail`` fields (another number), the first one empty."""

    target: str
    head: int
    tail: int


@dataclass(frozen=True)
class TrimRule:
    """Drop trailing empty fields of rows wider than ``width`` when the guard holds."""

    target: str
    width: int
    digit_fields: tuple[int, ...] = ()
    yes_no_fields: tuple[int, ...] = ()


@dataclass(frozen=True)
class Patch:
    """Delete field ``position`` of a known row identified by its first two fields."""

    filing_id: str
    amend_id: str
    position: int


@dataclass(frozen=True)
class RepairRules:
    stitch: tuple[StitchRule, ...] = ()
    stray_targets: tuple[str, ...] = ()
    stray_position: int = 7
    stray_pattern: str = r"^[CLE]?[0-9]+\z"
    patch_target: str | None = None
    patches: tuple[Patch, ...] = ()
    trims: tuple[TrimRule, ...] = ()
    realign: bool = True


# Records split by a stray line break: filer names after 6 fields (tail of 12),
# names after 2 fields (tail of 9).
STITCH_PRESETS = (StitchRule("filername", 6, 12), StitchRule("names", 2, 9))
# Registration cover pages (part 2) carry a stray empty field before entity_id.
STRAY_TARGETS = ("cvr2_registration",)
# Registration cover pages with a known surplus field, by (filing_id, amend_id).
PATCH_TARGET = "cvr_registration"
PATCH_PRESETS = (Patch("1719434", "0", 38), Patch("2329423", "0", 38))
# Surplus trailing tabs: receipts (63 columns, guard: fields 0, 5, 20, 21 are digits)
# and campaign cover pages (86 columns, guard: fields 37 to 40 are Y or N).
TRIM_PRESETS = (TrimRule("rcpt", 63, digit_fields=(0, 5, 20, 21)),
                TrimRule("cvr_campaign_disclosure", 86, yes_no_fields=(37, 38, 39, 40)))

PRESET_RULES = RepairRules(stitch=STITCH_PRESETS, stray_targets=STRAY_TARGETS, patch_target=PATCH_TARGET,
                           patches=PATCH_PRESETS, trims=TRIM_PRESETS)


def _is_text(line: bytes) -> bool:
    try:
        line.decode()
    except UnicodeDecodeError:
        return False
    return True


def stitch_within_splits(lines: DataFrame, rules=STITCH_PRESETS) -> DataFrame:
    """Rejoin split records whose two lines lie next to each other in one split of the input.

    ``lines`` has (path, line_no, line).  A head takes over its tail from the
    first tab on and is ``stitched``; the tail is ``absorbed``.  A head or tail
    whose neighbour was not at hand is an ``edge``, for ``stitch_edges`` to
    settle.  Lines are read once and never shuffled.
    """
    def widths(path: str) -> dict[int, int]:
        """Tail width for each head width of this file's rules."""
        return {r.head: r.tail for r in rules if path.upper().endswith(f"/{r.target.upper()}_CD.TSV")}

    def stitched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A head at the end of a batch is held back, as its tail may come first in the next one.
        held, previous = None, (None, 0)
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            if len(rows):
                done, held = pair(rows, previous)
                previous = rows["path"].iloc[-1], rows["line_no"].iloc[-1]
                yield done
        if held is not None:
            yield held.assign(stitched=False, absorbed=False, edge=True)

    def pair(rows: pd.DataFrame, previous: tuple) -> tuple[pd.DataFrame, pd.DataFrame | None]:
        files, names = pd.factorize(rows["path"])
        numbers, text, rules_of = rows["line_no"].to_numpy(), rows["line"].tolist(), [widths(name) for name in names]
        # Fields that a head's tail must have, and fields of a tail; 0 for all other lines.
        wanted, given = np.zeros((2, len(rows)), np.int64)
        for i in np.flatnonzero(np.array([len(r) > 0 for r in rules_of])[files] & (numbers > 1)).tolist():
            size, heads = text[i].count(b"\t") + 1, rules_of[files[i]]
            if (size in heads or size in heads.values()) and _is_text(text[i]):
                wanted[i], given[i] = heads.get(size, 0), size if size in heads.values() else 0
        head, tail = wanted > 0, given > 0
        follows = np.append(previous == (names[0], numbers[0] - 1),
                            (files[1:] == files[:-1]) & (numbers[1:] == numbers[:-1] + 1))
        absorbed = tail & follows & np.append(False, wanted[:-1] == given[1:])
        joined = np.append(absorbed[1:], False)
        for i in np.flatnonzero(joined).tolist():
            end = text[i + 1].strip(b"\r")
            text[i] = text[i].strip(b"\r") + end[end.index(b"\t"):]
        done = rows.assign(line=text, stitched=joined, absorbed=absorbed,
                           edge=(head & ~np.append(follows[1:], False)) | (tail & ~follows))
        return (done.iloc[:-1], rows.iloc[-1:]) if head[-1] else (done, None)

    return lines.select("path", "line_no", "line").mapInPandas(
        stitched, "path string, line_no long, line binary, stitched boolean, absorbed boolean, edge boolean")


def stitch_edges(edges: DataFrame, rules=STITCH_PRESETS) -> DataFrame:
    """Settle the heads and tails that ``stitch_within_splits`` left open: a few lines per split.

    ``edges`` has path, target, line_no and fields among its columns.  Heads
    found get their tail's fields without the first; all others stay as they are.
    """
    size, no = F.size("fields"), F.lit(False)
    head = reduce(or_, [(F.col("target") == r.target) & (size == r.head) for r in rules], no)
    tail = reduce(or_, [(F.col("target") == r.target) & (size == r.tail) for r in rules], no)
    ends = F.array(F.struct(F.when(head, F.col("line_no")).alias("line_no"), size.alias("_head"), F.lit(None).alias("_tail")),
                   F.struct(F.when(tail, F.col("line_no") - 1).alias("line_no"), F.lit(None).alias("_head"),
                            F.col("fields").alias("_tail")))
    fits = reduce(or_, [(F.col("target") == r.target) & (F.col("_head") == r.head) & (F.size("_tail") == r.tail) for r in rules], no)
    pairs = edges.select("path", "target", F.inline(ends)).where(F.col("line_no").isNotNull()) \
        .groupBy("path", "target", "line_no").agg(F.max("_head").alias("_head"), F.max("_tail").alias("_tail")).where(fits)
    roles = F.array(F.struct("line_no", "_tail", F.lit(False).alias("_gone")),
                    F.struct((F.col("line_no") + 1).alias("line_no"), F.lit(None).alias("_tail"), F.lit(True).alias("_gone")))
    found = edges.join(pairs.select("path", F.inline(roles)), ["path", "line_no"], "left")
    fields = F.when(F.col("_tail").isNotNull(), F.concat("fields", F.slice("_tail", 2, F.size("_tail")))).otherwise(F.col("fields"))
    return found.withColumns({"fields": fields, "stitched": F.col("_tail").isNotNull(),
                              "absorbed": F.coalesce("_gone", F.lit(False))}).select(*edges.columns)


def drop_stray_field(fields: Column, target: Column, width: Column, rules: RepairRules = PRESET_RULES) -> Column:
    """Delete the stray empty field of registration rows one field too wide."""
    if not rules.stray_targets:
        return fields
    p = rules.stray_position
    applies = (target.isin(*rules.stray_targets) & (F.size(fields) == width + 1)
               & (F.get(fields, F.lit(p)) == "") & F.get(fields, F.lit(p + 1)).rlike(rules.stray_pattern))
    return F.when(applies, F.filter(fields, lambda x, i: i != p)).otherwise(fields)


def patch_known_rows(fields: Column, target: Column, width: Column, rules: RepairRules = PRESET_RULES) -> Column:
    """Delete the listed surplus field of known rows one field too wide."""
    if not rules.patch_target or not rules.patches:
        return fields
    out = fields
    base = (target == rules.patch_target) & (F.size(fields) == width + 1)
    for patch in rules.patches:
        hit = base & (F.get(fields, F.lit(0)) == patch.filing_id) & (F.get(fields, F.lit(1)) == patch.amend_id)
        out = F.when(hit, F.filter(fields, _skip(patch.position))).otherwise(out)
    return out


def _skip(position: int):
    return lambda x, i: i != position


def _trim_guard(fields: Column, rule: TrimRule) -> Column:
    guard = F.lit(True)
    for i in rule.digit_fields:
        guard = guard & F.coalesce(F.get(fields, F.lit(i)).rlike(r"^[0-9]+\z"), F.lit(False))
    for i in rule.yes_no_fields:
        guard = guard & F.coalesce(F.get(fields, F.lit(i)).isin("Y", "N"), F.lit(False))
    return guard


def trim_trailing_fields(fields: Column, target: Column, rules: RepairRules = PRESET_RULES) -> Column:
    """Drop trailing '' fields of over-wide rows down to the width or the last non-empty field."""
    out = fields
    for rule in rules.trims:
        n = F.size(fields)
        from_end = F.array_position(F.transform(F.reverse(fields), lambda x: x != ""), True)
        last = F.when(from_end > 0, n - from_end + 1).otherwise(F.lit(0))
        trimmed = F.slice(fields, 1, F.greatest(F.lit(rule.width), last).cast("int"))
        applies = (target == rule.target) & (n > rule.width) & _trim_guard(fields, rule)
        out = F.when(applies, trimmed).otherwise(out)
    return out


def naml_positions(header: Column) -> Column:
    """0-based positions of last-name columns (names ending in _naml) in a lower-cased header."""
    return F.filter(F.sequence(F.lit(0), F.size(header) - 1),
                    lambda i: F.element_at(header, i + 1).endswith("_naml"))


def realign_name_fields(fields: Column, width: Column, positions: Column) -> Column:
    """Delete runs of empty fields inserted before last-name columns of over-wide rows.

    A fold over the last-name positions, left to right: at position p, if
    the field is '' and the run of '' fields starting there is no longer
    than the remaining surplus, the run goes and the surplus shrinks.  A run
    reaching the end of the line stays.
    """
    def step(acc, p):
        f = acc["f"]
        rest = F.slice(f, p + 1, F.size(f))
        first_text = F.array_position(F.transform(rest, lambda x: x != ""), True)
        run = first_text - 1
        ok = (F.element_at(f, p + 1) == "") & (first_text > 0) & (run <= acc["s"])
        cut = F.concat(F.slice(f, 1, p), F.slice(f, p + run + 1, F.size(f)))
        return F.when(ok, F.struct(cut.alias("f"), (acc["s"] - run).cast("int").alias("s"))).otherwise(acc)

    start = F.struct(fields.alias("f"), (F.size(fields) - width).cast("int").alias("s"))
    folded = F.aggregate(positions, start, step, lambda acc: acc["f"])
    return F.when(F.size(fields) > width, folded).otherwise(fields)


def normalize_dates(fields: Column, kinds: Column) -> Column:
    """Rewrite M/D/YYYY (any suffix) as yyyy-MM-dd in positions declared date or datetime."""
    return F.transform(fields, lambda x, i: F.when(F.get(kinds, i).isin("date", "datetime"), mdy_to_iso(x))
                       .otherwise(x))


def blank_to_null(fields: Column) -> Column:
    """Exactly '' becomes NULL; whitespace and padding stay."""
    return F.transform(fields, lambda x: F.nullif(x, F.lit("")))
