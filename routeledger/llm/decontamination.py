"""Benchmark passages in documents, also with other numbers, names or units than the benchmark has.

Texts become templates: numbers, names and units turn into typed placeholders. Windows of template words are hashed
and joined with those of the benchmark. What stood in the placeholders is compared along each aligned match: a copied
question keeps its values, a re-parameterised one replaces each value by the same other value throughout.

A capital shows a name only within a sentence of ordinary writing. Texts are therefore compared in three forms: with
names as plain words, which finds copies in other capitals; with capitalised words within sentences as names; and with
those that open sentences as names too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeledger.llm.storage import stored
from routeledger.llm.words import BYTE_VALUE, PLACE, chunks, mixed, random_odd, run_edges, run_hashes, text_buffers

WIDTH = 8
#: A match is this share of a benchmark item's windows, or this many windows in line: 13 words in a row.
LEAST_SHARE, LEAST_WINDOWS = 0.5, 6
LEAST_AGREEMENT = 0.75
#: With fewer different ordinary words in common, only windows with the item's own values count.
LEAST_WORDS = 4
#: Bits of the benchmark's window filter, whatever the size of the benchmark.
FILTER_BITS = 1 << 25

UNITS = ("mm cm m km in ft yd mi miles mile meters metres kilometers kilometres inches feet yards mg g kg t lb lbs oz "
         "grams kilograms pounds ounces tons ml l liters litres gallons s sec seconds min minutes h hours days weeks "
         "months years percent dollars euros cents pounds usd eur kmh mph degrees").split()

_word = np.zeros(256, bool)
_word[48:58] = _word[65:91] = _word[97:123] = _word[128:] = True
_digit = np.zeros(256, bool)
_digit[48:58] = True
_capital = np.zeros(256, bool)
_capital[65:91] = True
_point = np.zeros(256, bool)
_point[[0x2C, 0x2E]] = True
_stop = np.zeros(256, bool)
_stop[[0x0A, 0x0D, 0x21, 0x2E, 0x3A, 0x3F]] = True
#: Second bytes of the small letters of Cyrillic capitals, whose first byte is 0xD0.
_small_cyrillic = np.arange(256, dtype=np.uint8)
_small_cyrillic[0x80:0xB0] = [*range(0x90, 0xA0), *range(0xB0, 0xC0), *range(0x80, 0x90)]

NUMBER, NAME, UNIT = random_odd(61, 3)
WIDTH_FACTOR = random_odd(62, WIDTH + 1)
_units = np.frombuffer(" ".join(UNITS).encode(), np.uint8)
_first, _last = run_edges(_word[_units], np.array([0, len(_units)]))
UNIT_HASHES = np.unique(run_hashes(_units, np.flatnonzero(_first), np.flatnonzero(_last) + 1, BYTE_VALUE))


def _templates(text: np.ndarray, edges: np.ndarray) -> tuple:
    """For each form, word hashes and whether each is a placeholder; then what the forms share.

    That is the text in small letters, word starts and ends, and each row's first word.

    The forms take as names no words, capitalised words within a sentence, and all capitalised words. Words in capitals
    throughout are ordinary words.
    """
    text = text.copy()
    capital = _capital[text]
    accented = np.zeros(len(text), bool)
    lead, tail = text[:-1], text[1:]
    cyrillic = (lead == 0xD0) & (tail <= 0xAF)
    accented[1:] = (lead == 0xC3) & (tail >= 0x80) & (tail <= 0x9E) & (tail != 0x97)
    text[accented] += 0x20
    lead[cyrillic & ((tail < 0x90) | (tail >= 0xA0))] = 0xD1
    tail[cyrillic] = _small_cyrillic[tail[cyrillic]]
    accented[1:] |= cyrillic
    capital[:-1] |= accented[1:]
    small = np.concatenate([(text >= 97) & ~accented | (text < 65), [True, True]])  # no capital, or no letter
    small[:len(text)] &= ~capital
    inside = _word[text]
    if len(text) > 2:
        inside[1:-1] |= _point[text[1:-1]] & _digit[text[:-2]] & _digit[text[2:]]
    first, last = run_edges(inside, edges)
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    firsts = np.searchsorted(starts, edges)
    hashes = run_hashes(text, starts, stops, BYTE_VALUE)
    number = _digit[text[starts]]
    after_number = np.concatenate([[False], number[:-1]])[:len(starts)]
    ended = np.concatenate([[0], np.cumsum(_stop[text])])
    opens = np.ones(len(starts), bool)
    opens[1:] = ended[starts[1:]] > ended[stops[:-1]]
    opens[firsts[:-1][firsts[:-1] < len(starts)]] = True
    after_number &= ~opens
    unit = after_number & np.isin(hashes, UNIT_HASHES)
    second = starts + 1 + np.isin(text[starts], (0xC3, 0xD0, 0xD1))
    name = capital[starts] & (stops > second) & small[second] & ~unit
    hashes[number], hashes[unit] = NUMBER, UNIT
    forms = [(np.where(names, NAME, hashes), number | unit | names) for names in (name & False, name & ~opens, name)]
    return forms, text, starts, stops, firsts


def _windows(column: pa.Array, widths: list[int] | None, bitmap: np.ndarray | None) -> Iterator[tuple]:
    """Row, position, windows of the row, width, form, hash, placeholders and ordinary words of template windows.

    With a ``bitmap`` only windows whose hash is in it.
    ``widths`` None takes the full width, or the whole text where it is shorter.
    """
    data, offsets = text_buffers(column)
    for top, end in chunks(offsets):
        base = int(offsets[top])
        text = data[base:int(offsets[end])]
        forms, text, starts, stops, firsts = _templates(text, offsets[top:end + 1] - base)
        words = np.diff(firsts)
        for width in widths or range(1, WIDTH + 1):
            count = max(0, len(starts) - width + 1)
            fits = words >= width if widths or width == WIDTH else words == width
            whole = np.zeros(len(starts) + 1, np.int64)
            np.add.at(whole, firsts[:-1][fits], 1)
            np.add.at(whole, firsts[1:][fits] - width + 1, -1)
            whole = np.cumsum(whole)[:count] > 0
            for form, (hashes, slots) in enumerate(forms):
                rolled = np.full(count, WIDTH_FACTOR[width])
                for k in range(width):
                    rolled += hashes[k:k + count] * PLACE[k]
                rolled = mixed(rolled)
                good = whole
                if bitmap is not None:
                    held = bitmap[((rolled & np.uint64(FILTER_BITS - 1)) >> np.uint64(6)).astype(np.int64)]
                    good = whole & ((held >> (rolled & np.uint64(63))) & np.uint64(1) > 0)
                found = np.flatnonzero(good)
                rows = np.searchsorted(firsts, found, "right") - 1
                plain = hashes.view(np.int64)
                for row, at, code in zip(rows.tolist(), found.tolist(), rolled[found].view(np.int64).tolist()):
                    held = [{"at": int(k - firsts[row]), "value": text[starts[k]:stops[k]].tobytes().decode().lower()}
                            for k in range(at, at + width) if slots[k]]
                    yield (top + row, at - int(firsts[row]), max(1, int(words[row]) - width + 1), width, form, code, held,
                           plain[at:at + width][~slots[at:at + width]].tolist())


_SLOTS = pa.list_(pa.struct([("at", pa.int64()), ("value", pa.string())]))
_FIELDS = [("position", pa.int64()), ("windows", pa.int64()), ("width", pa.int64()), ("form", pa.int64()),
           ("hash", pa.int64()), ("slots", _SLOTS), ("words", pa.list_(pa.int64()))]


def _template_windows(texts: DataFrame, key: str, widths: list[int] | None = None,
                      bitmap: Broadcast | None = None) -> DataFrame:
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = list(_windows(part.column(1), widths, bitmap and bitmap.value))
            columns = list(zip(*found)) if found else [[] for _ in range(len(_FIELDS) + 1)]
            arrays = [part.column(0).take(pa.array(columns[0], pa.int64()))]
            arrays += [pa.array(values, kind) for values, (_, kind) in zip(columns[1:], _FIELDS)]
            yield pa.RecordBatch.from_arrays(arrays, names=[key, *(name for name, _ in _FIELDS)])
    return texts.select(F.col(key).cast("long"), F.col("text").cast("string")).where(F.col(key).isNotNull()).mapInArrow(
        batches, f"{key} long, position long, windows long, width long, form long, hash long, "
                 "slots array<struct<at: long, value: string>>, words array<long>")


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document (doc_id, text) and a benchmark item (item_id, text) whose passage it holds.

    One row per pair: doc_id, item_id, windows (template windows in line), share (of the item's windows) and agreement
    (share of placeholder values that are replaced consistently; 1 without placeholders). A pair counts from half of
    the item's eight-word windows or 13 words in a row, and an agreement of 0.75. An item of fewer than eight words
    must occur whole. Where fewer than four different ordinary words match, as in sums and number series, only windows
    with the same values count, since any table of numbers fits their placeholders. Null and empty texts match nothing,
    and rows without an id are left out. Rows that repeat an id count together. Other columns are ignored.
    """
    items = stored(_template_windows(benchmark, "item_id"), "benchmark")
    # both collections are bounded: by the eight widths, and by the size of the filter
    widths = sorted(row["width"] for row in items.select("width").distinct().collect()) or [WIDTH]
    word = F.shiftright(F.col("hash").bitwiseAND(F.lit(FILTER_BITS - 1)), 6).alias("word")
    bits = items.groupBy(word).agg(F.bit_or(F.expr("shiftleft(1L, cast(hash & 63 as int))")).alias("bits")).toPandas()
    bitmap = np.zeros(FILTER_BITS // 64, np.uint64)
    bitmap[bits["word"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64).view(np.uint64)
    passing = _template_windows(documents, "doc_id", widths, documents.sparkSession.sparkContext.broadcast(bitmap))

    met = stored(passing.alias("d").join(items.alias("i"), ["hash", "width", "form"]).select(
        "doc_id", "item_id", "form", (F.col("d.position") - F.col("i.position")).alias("shift"), F.col("i.position"),
        F.col("i.windows"), F.arrays_zip(F.col("i.slots").alias("asked"), F.col("d.slots").alias("found")).alias(
            "slots"), F.col("i.words")), "matches")
    aligned = ["doc_id", "item_id", "form", "shift"]
    copied = F.forall("slots", lambda slot: slot["asked"]["value"] == slot["found"]["value"])
    lines = met.groupBy(*aligned, "position").agg(
        F.max("windows").alias("windows"), F.max(copied).alias("copied"), F.max("words").alias("words"))
    lines = lines.groupBy(aligned).agg(
        F.count(F.lit(1)).alias("matched"), F.count_if("copied").alias("copied"), F.max("windows").alias("total"),
        (F.size(F.array_distinct(F.flatten(F.collect_set("words")))) >= LEAST_WORDS).alias("worded"))
    lines = lines.withColumn("matched", F.when(F.col("worded"), F.col("matched")).otherwise(F.col("copied")))
    lines = lines.where("matched > 0")
    lines = lines.where((F.col("matched") >= F.col("total") * LEAST_SHARE) | (F.col("matched") >= LEAST_WINDOWS))
    # for each value asked for, how often its most frequent replacement stands in its place
    slots = met.select(*aligned, F.explode("slots").alias("slot")).select(
        *aligned, F.col("slot.asked.at").alias("at"), F.col("slot.asked.value").alias("asked"),
        F.col("slot.found.value").alias("found")).distinct()
    kept = slots.groupBy(*aligned, "asked", "found").agg(F.count(F.lit(1)).alias("n"))
    kept = kept.groupBy(*aligned, "asked").agg(F.max("n").alias("most"), F.sum("n").alias("n"))
    kept = kept.groupBy(aligned).agg((F.sum("most") / F.sum("n")).alias("agreement"))
    lines = lines.join(kept, aligned, "left").withColumn(
        "agreement", F.when(F.col("worded"), F.coalesce("agreement", F.lit(1.0))).otherwise(1.0))
    return (lines.where(F.col("agreement") >= LEAST_AGREEMENT).groupBy("doc_id", "item_id")
            .agg(F.max(F.struct("matched", "total", "agreement")).alias("best"))
            .select("doc_id", "item_id", F.col("best.matched").alias("windows"),
                    (F.col("best.matched") / F.col("best.total")).alias("share"),
                    F.col("best.agreement").alias("agreement")))
