"""Secrets in text: known key formats, and strings that pass for random, by SQL functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrichkit.session import cut_lineage

KEYWORDS = r"(?i:password|passwd|secret|token|api_?key)"
ASSIGNED = KEYWORDS + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

#: Encodings a run may have, the narrowest first: name, the characters it must consist of, its alphabet in order.
ENCODINGS = [
    ("hex", "^([0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef"),
    ("letters of one case", "^([a-z]+|[A-Z]+)$", "abcdefghijklmnopqrstuvwxyz"),
    ("base32", "^[A-Z2-7]+$", "abcdefghijklmnopqrstuvwxyz234567"),
    ("base36", "^([0-9a-z]+|[0-9A-Z]+)$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("letters", "^[A-Za-z]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
    ("base64", "^[A-Za-z0-9+/_-]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
]
#: Encodings in which upper and lower case differ.
CASED = [i for i, (*_, alphabet) in enumerate(ENCODINGS) if alphabet != alphabet.lower()]
#: From this length on, the tests tell random letters of one case from long words.
ONE_CASE_CHARS = 48
#: Strings of up to so many characters are judged together.
LENGTH_BANDS = [24, 32, 48, 64, 128, 512]
KIND_ORDER = ["assign", "access", "hex", "random"]

SPAN = "struct<start:int,end:int,kind_no:int,value:string>"


def matches(text: Column, pattern: str, kind: str) -> Column:
    """All leftmost non-overlapping matches with their code point positions.

    The text between matches comes from splitting at the same pattern; adding
    up lengths gives the positions.
    """
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    lengths = F.transform(F.slice(between, 1, F.size(found)), F.length)

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + pair["gap"]
        end = (start + F.length(pair["value"])).cast("int")
        span = F.struct(start.cast("int").alias("start"), end.alias("end"), F.lit(KIND_ORDER.index(kind)).alias("kind_no"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    pairs = F.arrays_zip(lengths.alias("gap"), found.alias("value"))
    return F.aggregate(pairs, none, add, lambda done: done["spans"])


def _where_present(text: Column, present: Column, spans: Column) -> Column:
    """``spans`` only for texts that can hold any, since most hold none."""
    return F.when(present, spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def known_formats(text: Column) -> Column:
    """Assigned passwords and tokens, access key ids and long hexadecimal runs."""
    assigned = F.filter(matches(text, ASSIGNED, "assign"), lambda s: F.length(F.regexp_extract(s["value"], ASSIGNED, 1)) >= 12)
    return F.concat(
        _where_present(text, text.rlike(KEYWORDS), assigned),
        _where_present(text, text.contains("AKIA"), matches(text, "AKIA[A-Z0-9]{14,}", "access")),
        _where_present(text, text.rlike("[0-9a-f]{16}"), matches(text, "[0-9a-f]{16,}", "hex")),
    )


def testable(value: Column) -> Column:
    """Whether the tests can judge a string: it has letters, and is long if those of one case are all it has."""
    return value.rlike("[A-Za-z]") & (~value.rlike("^([a-z]+|[A-Z]+)$") | (F.length(value) >= ONE_CASE_CHARS))


def _upper_tail(z: Column) -> Column:
    """P(Z > z) of a standard normal, by a logistic curve within 0.0002 of it."""
    z = F.greatest(F.least(z, F.lit(8.0)), F.lit(-8.0))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def randomness(runs: DataFrame) -> DataFrame:
    """``runs(value)`` with ``p_value``: how well each string agrees with uniformly random characters.

    Three tests run on the characters' places in the alphabet of the inferred
    encoding: chi-squared uniformity, the number of runs below and above the
    alphabet's middle, and lag-one serial correlation. The least p-value
    counts, times three. Strings that are not ``testable`` get 0.
    """
    encoding = F.coalesce(*[F.when(F.col("value").rlike(p), F.lit(i)) for i, (_, p, _) in enumerate(ENCODINGS)])
    alphabet = F.element_at(F.array(*[F.lit(a) for *_, a in ENCODINGS]), F.col("encoding") + 1)
    plain = F.when(F.col("encoding").isin(CASED), F.translate("value", "-_", "+/")).otherwise(F.lower("value"))
    halves = [("0" * (len(a) // 2)).ljust(len(a), "1") for *_, a in ENCODINGS]
    sides = F.coalesce(*[F.when(F.col("encoding") == i, F.translate("plain", a, h)) for i, ((*_, a), h) in enumerate(zip(ENCODINGS, halves, strict=True))])
    places = F.transform(F.split("plain", ""), lambda c: F.instr(F.col("alphabet"), c).cast("double"))
    n, size = F.col("n"), F.col("size")
    rows = (
        runs.withColumn("encoding", encoding)
        .withColumns({"alphabet": alphabet, "plain": plain, "n": F.length("value").cast("double")})
        .withColumns({"size": F.length("alphabet").cast("double"), "sides": sides, "places": places})
    )
    squares = F.aggregate(
        F.array_distinct(F.split("plain", "")), F.lit(0.0), lambda total, c: total + F.pow(n - F.length(F.replace(F.col("plain"), c, F.lit(""))), F.lit(2.0))
    )
    high = F.length(F.replace("sides", F.lit("0"), F.lit(""))).cast("double")
    changes = F.length(F.regexp_replace("sides", "0+|1+", "x")).cast("double")
    mean = F.aggregate("places", F.lit(0.0), lambda a, x: a + x) / n
    rows = rows.withColumns({"squares": squares, "high": high, "changes": changes, "mean": mean})
    offsets = F.transform("places", lambda x: x - F.col("mean"))
    rows = rows.withColumn("offsets", offsets)
    products = F.zip_with(F.slice("offsets", F.lit(1), F.size("offsets") - 1), F.slice("offsets", F.lit(2), F.size("offsets") - 1), lambda a, b: a * b)
    lagged = F.aggregate(products, F.lit(0.0), lambda a, x: a + x)
    variance = F.aggregate("offsets", F.lit(0.0), lambda a, x: a + x * x)

    free = size - 1
    chi = F.col("squares") * size / n - n
    cube = F.pow(F.greatest(chi, F.lit(0.0)) / free, F.lit(1 / 3))
    uniform = _upper_tail((cube - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free)))
    both = 2 * F.col("high") * (n - F.col("high"))
    expected = both / n + 1
    spread = F.sqrt(both * (both - n) / (n * n * (n - 1)))
    turns = F.when(both > n, 2 * _upper_tail(F.abs((F.col("changes") - expected) / spread))).otherwise(0.0)
    serial = F.when(variance > 0, 2 * _upper_tail(F.abs(lagged / variance * F.sqrt(n)))).otherwise(0.0)
    return rows.select(*runs.columns, F.when(testable(F.col("value")), F.least(3 * F.least(uniform, turns, serial), F.lit(1.0))).otherwise(0.0).alias("p_value"))


def dismissal_thresholds(scored: DataFrame, rate: float) -> dict[int, float]:
    """Per length band, the p-value up to which strings are dismissed as not random.

    Benjamini-Hochberg within each band: short strings, on which the tests
    have little power, don't set the bar for long ones. P-values are counted
    in 1,000 bins, so only bands times bins rows are gathered.
    """
    bins = scored.groupBy("band", F.ceil(F.col("p_value") * 1000).alias("bin")).count().collect()
    out = {}
    for band in {r["band"] for r in bins}:
        own = sorted((r["bin"], r["count"]) for r in bins if r["band"] == band)
        total, below, out[band] = sum(n for _, n in own), 0, 0.0
        for upto, n in own:
            below += n
            if upto / 1000 <= rate * below / total:
                out[band] = upto / 1000
    return out


def secret_spans(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_random_chars: int = 20, false_discovery_rate: float = 0.05
) -> DataFrame:
    """``doc_id, known, random`` spans of every document; each span has start, end, kind_no and value.

    ``known`` holds the matches of ``known_formats``; ``random`` holds other
    runs of at least ``min_random_chars`` characters that the tests of
    ``randomness`` don't tell from random strings. Positions are code points,
    the end exclusive. Null and empty texts have no spans. Every row is judged
    by itself, also when its id is null or that of another row.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    run = f"[A-Za-z0-9+/_-]{{{min_random_chars},}}"
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    apart = lambda s: ~F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    found = cut_lineage(
        rows.select("doc_id", known_formats(text).alias("known"), _where_present(text, text.rlike(run), matches(text, run, "random")).alias("runs"))
        .withColumn("runs", F.filter("runs", lambda s: testable(s["value"]) & apart(s)))
        .withColumn("row", F.monotonically_increasing_id()),  # written, so that both sides of the join agree on rows
        "secret-spans",
    )
    band = F.lit(len(LENGTH_BANDS))
    for i in reversed(range(len(LENGTH_BANDS))):
        band = F.when(F.length("value") <= LENGTH_BANDS[i], i).otherwise(band)
    runs = found.where(F.size("runs") > 0).select("row", F.explode("runs").alias("run")).select("row", "run", F.col("run.value").alias("value"))
    scored = cut_lineage(randomness(runs).withColumn("band", band), "secret-runs")
    limits = dismissal_thresholds(scored, false_discovery_rate)
    dismissed = F.coalesce(*[F.when(F.col("band") == b, F.col("p_value") <= p) for b, p in limits.items()], F.lit(False))
    kept = scored.where(~dismissed).groupBy("row").agg(F.sort_array(F.collect_list("run")).alias("random"))
    return found.join(kept, "row", "left").select(
        "doc_id", "known", F.coalesce("random", F.array().cast(f"array<{SPAN}>")).alias("random")
    )
