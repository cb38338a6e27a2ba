"""Documents that hold passages of a benchmark, found by winnowing.

Of every window of consecutive k-word hashes the smallest is kept as a
fingerprint. Two texts that share a span of ``window`` words share the whole
window of hashes in it, and so the fingerprint. Fingerprints of documents and
benchmark are joined, and every hit is extended to whole windows by comparing
the words themselves, so a chance equality of hashes never counts.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: ASCII characters that end a word.
BREAKS = "".join(c for c in map(chr, range(128)) if not c.isalnum())
#: The upper half of a number orders and names a k-gram, the lower half holds its place.
HASH_BITS = -(1 << 32)


def words(text: str) -> Column:
    """Runs of digits, letters and anything outside ASCII, with A-Z lower-cased."""
    plain = F.translate(F.coalesce(F.col(text), F.lit("")), UPPER + BREAKS, LOWER + " " * len(BREAKS))
    return F.array_remove(F.split(plain, " "), "")


def fold(values: Column, width: int, combine: Callable[[Column, Column], Column]) -> Column:
    """Combine every ``width`` neighbours of an array into the place of the first.

    Spans double in length, so there are about log2(width) passes. The last
    ``width`` - 1 places hold unfinished spans. A one-element array holds each
    pass, which keeps it from being computed for every use."""
    span = 1
    while span < width:
        step = min(span, width - span)

        def widen(a: Column) -> Column:
            return F.zip_with(a, F.slice(a, step + 1, F.greatest(F.size(a) - step, F.lit(0))), combine)

        values = F.get(F.transform(F.array(values), widen), F.lit(0))
        span += step
    return values


def once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once per row: a generator of one row keeps
    the optimizer from copying their expressions into what uses them."""
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(k) for k, c in columns.items()]))))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def winnow(hashes: Column, window: int) -> Column:
    """Two arrays for an array of word hashes:

    * windows: a hash of every window, by its first word
    * marks: the fingerprints, each with span (the window), gram (hash), first (a
      word, from 0) and near (hashes of the windows that start there or later and hold the gram)."""
    k = (window + 1) // 2
    n = F.greatest(F.size(hashes) - (window - 1), F.lit(0))

    def read(grams: Column) -> Column:
        placed = F.transform(grams, lambda x, i: x.bitwiseAND(F.lit(HASH_BITS)).bitwiseOR(i.cast("bigint")))
        least = F.slice(fold(placed, window - k + 1, lambda x, y: F.least(x, y)), 1, n)
        # two k-grams cover a window
        ends = F.slice(grams, window - k + 1, n)
        return F.struct(F.array_distinct(least).alias("least"), F.zip_with(F.slice(grams, 1, n), ends, lambda x, y: F.xxhash64(x, y)).alias("windows"))

    def mark(found: Column) -> Column:
        def around(x: Column) -> Column:
            place = x.bitwiseAND(F.lit((1 << 32) - 1)).cast("int")
            first = F.greatest(place - (window - k), F.lit(0))
            near = F.slice(found["windows"], first + 1, place - first + 1)
            return F.struct(F.lit(window).alias("span"), F.shiftright(x, 32).cast("int").alias("gram"), first.alias("first"), near.alias("near"))

        return F.struct(found["windows"].alias("windows"), F.transform(found["least"], around).alias("marks"))

    return bound(bound(fold(hashes, k, lambda x, y: F.xxhash64(x, y)), read), mark)


def overlap(docs: DataFrame, benchmark: DataFrame, window: int = 13, one_in: int = 20) -> DataFrame:
    """``docs`` with the columns n_words, n_hit, item_ids and contaminated.

    A word is hit where ``window`` consecutive words of a benchmark item occur;
    an item of fewer words, but not none, counts as one window. item_ids are
    the items with such windows, as sorted strings. A document is contaminated
    when words are hit and they make up at least one in ``one_in`` of its words.

    NULL texts have no words. Columns of the four names are replaced. Rows with
    equal doc_id (NULL included) are each judged by their own text.

    Windows that many items share are searched for once: a document meets each
    distinct window, and each distinct set of items with windows in it, one time."""
    docs = docs.drop("n_words", "n_hit", "item_ids", "contaminated")
    items = once(benchmark.select(F.col("item_id").cast("string").alias("item"), "text"), words=words("text")).where(F.size("words") > 0)
    size = F.least(F.size("words"), F.lit(window))
    spans = sorted(r[0] for r in items.select(size.alias("n")).distinct().collect())  # window numbers at most

    hashed = once(items, hashes=F.transform("words", lambda x: F.xxhash64(x)))
    by_span = F.coalesce(*[F.when(size == m, winnow(F.col("hashes"), m)) for m in spans or [window]])
    hashed = once(hashed, found=by_span).select("item", "words", size.alias("span"), "found.*")
    grams = hashed.select(F.inline("marks")).select("span", "gram").distinct()
    spelled = F.transform("windows", lambda h, i: F.struct(h.alias("hash"), F.concat_ws(" ", F.slice("words", i + 1, F.col("span"))).alias("window")))
    owned = hashed.select("item", "span", F.inline(spelled)).groupBy("span", "hash", "window").agg(F.array_sort(F.collect_set("item")).alias("items"))
    owned = owned.withColumn("owners", F.sha2(F.to_json("items"), 256))
    owners = owned.groupBy("owners").agg(F.any_value("items").alias("items"))

    hashed = once(docs.select("doc_id", words("text").alias("words")), hashes=F.transform("words", lambda x: F.xxhash64(x)))
    marks = F.flatten(F.array(*[winnow(F.col("hashes"), m)["marks"] for m in spans or [window]]))
    met = hashed.select("doc_id", F.inline(marks)).join(grams, ["span", "gram"], "left_semi")
    met = met.select("doc_id", "span", "first", F.posexplode("near").alias("i", "hash")).select("doc_id", "span", (F.col("first") + F.col("i")).alias("a"), "hash")
    met = met.join(owned.drop("items"), ["span", "hash"])
    hits = met.groupBy("doc_id", "owners").agg(F.collect_set(F.struct("a", "span", "window")).alias("places"))
    hits = hits.join(owners, "owners").groupBy("doc_id").agg(F.collect_list(F.struct("items", "places")).alias("hits"))

    own = "_"  # starts the names of columns that are only used here
    while any(c.startswith(own) for c in docs.columns):
        own += "_"
    hits = hits.select(F.col("doc_id").alias(f"{own}id"), F.col("hits").alias(f"{own}hits"))
    joined = docs.join(hits, docs["doc_id"].eqNullSafe(hits[f"{own}id"]), "left")
    read = once(joined, **{f"{own}words": words("text")})

    def in_text(x: Column) -> Column:
        return F.concat_ws(" ", F.slice(f"{own}words", x["a"] + 1, x["span"])) == x["window"]

    found = F.transform(f"{own}hits", lambda h: F.struct(h["items"].alias("items"), F.filter(h["places"], in_text).alias("places")))
    read = once(read, **{f"{own}found": F.filter(found, lambda h: F.size(h["places"]) > 0)})
    ranges = F.array_sort(F.array_distinct(F.transform(F.flatten(F.col(f"{own}found.places")), lambda x: F.struct(x["a"].alias("a"), (x["a"] + x["span"]).alias("b")))))
    covered = F.aggregate(
        ranges, F.struct(F.lit(0).alias("to"), F.lit(0).cast("bigint").alias("n")),
        lambda s, x: F.struct(F.greatest(s["to"], x["b"]).alias("to"), (s["n"] + F.greatest(x["b"] - F.greatest(x["a"], s["to"]), F.lit(0))).alias("n")),
    )["n"]
    ids = F.array_sort(F.array_distinct(F.flatten(F.col(f"{own}found.items"))))
    read = once(
        read, n_words=F.size(f"{own}words").cast("bigint"),
        n_hit=F.coalesce(covered, F.lit(0).cast("bigint")), item_ids=F.coalesce(ids, F.array().cast("array<string>")),
    )
    return read.drop(*[f"{own}{c}" for c in ("id", "hits", "words", "found")]).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (one_in * F.col("n_hit") >= F.col("n_words"))
    )
