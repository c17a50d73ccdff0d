"""Remove runs of lines that an earlier place of the corpus has already.

Winnowing: every few consecutive lines have a fingerprint, and of each window
of fingerprints the smallest is selected.  Equal runs select equal
fingerprints, so every long enough repeat is found from few rows.  Each
selected fingerprint is joined with its first occurrence, the match is
extended line by line in both directions, and the later run is deleted.

A paragraph can be one line, so runs of fewer lines count too if they are long:
all of those have a fingerprint, and the later ones are deleted as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenstat.session import checkpointed

MARK_SLICES = 64


def remove_repeated_lines(documents: DataFrame, lines: int = 3, window: int = 2, chars: int = 100) -> DataFrame:
    """Each document without its runs of ``lines`` or more lines that equal a
    run at an earlier place (smaller doc_id, or further up in the same text),
    and without shorter runs that do so and have ``chars`` characters or more.

    Lines are compared without spaces at their ends.  Every repeat of
    ``lines + window - 1`` lines is found; it is deleted as far as it equals
    the surroundings of its fingerprint's first occurrence.  Every repeat of up
    to ``lines`` lines with ``chars`` characters is found and deleted whole, and
    so is a text of so few lines, however short, that equals an earlier text.
    Runs of blank lines alone are left.  Returns doc_id, n_lines, n_removed and kept_text.
    A null text has no lines and a null kept_text, an empty one has one line.
    Rows without an id are left out; ids should be unique, and rows that repeat
    one lose the same lines.  Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    hashed = F.transform(F.split("text", "\n"), lambda line: F.xxhash64(F.trim(line)))
    sizes = F.transform(F.split("text", "\n"), lambda line: F.length(F.trim(line)))
    hashes = checkpointed(texts.where("text is not null").select("doc_id", hashed.alias("hashes"), sizes.alias("sizes")).dropDuplicates(["doc_id"]))
    blank = "xxhash64('')"
    grams = F.expr(
        f"transform(sequence(1, size(hashes) - {lines - 1}), i -> "
        f"if(forall(slice(hashes, i, {lines}), h -> h = {blank}), 9223372036854775807L, xxhash64(slice(hashes, i, {lines}))))"
    )
    # Places (from 1) of each window's smallest fingerprint; a shorter text is one window.
    chosen = F.expr(
        f"transform(array_distinct(transform(sequence(1, greatest(size(grams) - {window - 1}, 1)), "
        f"i -> int(i + array_position(slice(grams, i, {window}), array_min(slice(grams, i, {window}))) - 1))), p -> struct(p as place, grams[p - 1] as mark))"
    )
    marks = hashes.where(F.size("hashes") >= lines).select("doc_id", grams.alias("grams")).select("doc_id", F.inline(chosen)).where("mark <> 9223372036854775807L")
    first = marks.groupBy("mark").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("n")).where("n > 1")
    matches = marks.join(first, "mark").where("struct(doc_id, place) > first")
    matches = matches.groupBy("doc_id", F.col("first.doc_id").alias("source"), (F.col("place") - F.col("first.place")).alias("shift"))
    matches = matches.agg(F.collect_set("place").alias("places"))
    runs = _extended(matches, hashes).unionAll(_long_repeats(hashes, lines, chars))
    runs = runs.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("runs"))
    split = texts.join(runs, "doc_id", "left").select("doc_id", "text", F.split("text", "\n").alias("lines"), F.expr("array_distinct(flatten(transform(runs, r -> sequence(r.start, r.end))))").alias("gone"))
    kept = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.expr("array_join(transform(array_except(sequence(1, size(lines)), gone), i -> lines[i - 1]), '\n')"))
    return split.select("doc_id", F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"), F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"), kept.alias("kept_text"))


def _extended(matches: DataFrame, hashes: DataFrame) -> DataFrame:
    """The first and last line of each match's runs, extended both ways."""
    own = matches.join(hashes, "doc_id")
    both = own.join(hashes.select(F.col("doc_id").alias("source"), F.col("hashes").alias("others")), "source")
    low, high = "greatest(1, 1 + shift)", "least(size(hashes), size(others) + shift)"
    # Places at which the two texts differ, and the places just outside the common range.
    breaks = F.expr(f"concat(array({low} - 1), filter(sequence({low}, {high}), i -> hashes[i - 1] <> others[i - shift - 1]), array({high} + 1))")
    # Fingerprints of one run give the same ends, so the run is there once.
    runs = F.expr("array_distinct(transform(places, p -> struct(int(array_max(filter(breaks, b -> b < p)) + 1) as start, int(array_min(filter(breaks, b -> b > p)) - 1) as end)))")
    return both.withColumn("breaks", breaks).select("doc_id", F.inline(runs))


def _long_repeats(hashes: DataFrame, lines: int, chars: int) -> DataFrame:
    """First and last line of the runs of up to ``lines`` lines that occur earlier and have
    ``chars`` characters or are a whole text."""
    runs = F.expr(
        f"flatten(transform(sequence(1, least({lines}, size(hashes))), n -> transform("
        f"filter(sequence(1, size(hashes) - n + 1), i -> aggregate(slice(sizes, i, n), 0, (a, b) -> a + b) >= if(n = size(hashes), 1, {chars})), "
        "i -> struct(i as place, n as length, xxhash64(slice(hashes, i, n)) as mark))))"
    )
    # One line may be in a large part of all texts, so its places meet the first one in several slices.
    marks = hashes.select("doc_id", F.pmod(F.xxhash64("doc_id"), F.lit(MARK_SLICES)).cast("int").alias("part"), F.inline(runs))
    first = marks.groupBy("mark").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("n"), F.expr("bit_or(shiftleft(1L, part))").alias("parts")).where("n > 1")
    first = first.select("mark", "first", F.explode(F.expr(f"filter(sequence(0, {MARK_SLICES - 1}), p -> getbit(parts, p) = 1)")).alias("part"))
    return marks.join(first, ["mark", "part"]).where("struct(doc_id, place) > first").select("doc_id", F.col("place").alias("start"), F.expr("place + length - 1").alias("end"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that occur earlier."""
    return remove_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
