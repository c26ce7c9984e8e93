"""Find credentials in texts: fixed patterns, and strings that look random.

The patterns find assignments to names like ``password``, cloud access ids
and long hexadecimal runs.  Other long strings are judged by two character
Markov models, one of random strings and one of ordinary words and
identifiers: a string is reported if the log-likelihood ratio of the first
to the second exceeds a threshold.

The models learn from labelled samples of the characters that candidates
have: keys, made from hash values or found by the patterns, and ordinary
strings, which are words of the texts joined the way paths, slugs and
identifiers are, and rules.  All of it is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.session import work_path

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")

#: Strings of either label that the models are fitted on, at most.
SAMPLE_STRINGS = 20_000
#: Documents that the ordinary words come from, at most.
SAMPLE_DOCS = 2_000
#: Least log-likelihood ratio of a string that is reported.
LEAST_RATIO = 10.0
#: How ordinary strings join words; the last one also capitalises them.
JOINTS = ("-", "/", "_", "+", "=", "")
#: Characters that rules consist of, and how many of each a sample holds.
RULES, RULE = "-=_+/x0", 20_000
_ALPHABET = 66
#: By kind: pattern, the group that is the value, and how many characters the value has at least.
_PATTERNS = ((ASSIGN, 2, 6), (ACCESS, 0, 20), (HEX, 0, 24), (CANDIDATE, 0, 20))
#: Weight of a character's overall share in its share after another one.
_PRIOR = 10


def _pieces(text: Column) -> Column:
    """Array of (kind, at, gap, size, value): each match in order, with the length of the text before it.

    Spark returns matches without positions; :func:`_spans` sums these lengths.
    """
    none = F.array().cast("array<struct<kind:int,at:int,gap:int,size:int,value:string>>")
    every = []
    for kind, (pattern, group, _) in enumerate(_PATTERNS):
        whole, value = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
        parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), value.alias("value"))
        named = F.transform(parts, lambda x, i: F.struct(F.lit(kind).alias("kind"), i.alias("at"), F.length(x["gap"]).alias("gap"), F.length(x["whole"]).alias("size"), x["value"].alias("value")))
        every.append(F.when(F.coalesce(text.rlike(pattern), F.lit(False)), F.filter(named, lambda x: x["size"].isNotNull())).otherwise(none))
    return F.concat(*every)


def _spans(found: DataFrame) -> DataFrame:
    """Rows (of, start, end, kind, value) of all long enough matches, without random candidates that overlap another kind.

    ``found`` has a row (of, pieces) for each text, so a window holds the
    matches of one text.
    """
    each = found.where(F.size("pieces") > 0).dropDuplicates(["of"]).select("of", F.explode("pieces").alias("x")).select("of", "x.*")
    own = Window.partitionBy("of", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    placed = each.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(own).cast("int")).withColumn("start", F.col("end") - F.col("size"))
    least = F.element_at(F.array(*(F.lit(n) for _, _, n in _PATTERNS)), F.col("kind") + 1)
    placed = placed.where(F.length("value") >= least).select("of", "start", "end", "kind", "value")
    random, before = F.col("kind") == KINDS.index("random"), lambda *order: Window.partitionBy("of").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    furthest = F.max(F.when(~random, F.col("end"))).over(before("start", "kind"))
    nearest = F.min(F.when(~random, F.col("start"))).over(before(F.desc("start"), F.desc("kind")))
    seen = placed.withColumns({"furthest": furthest, "nearest": nearest})
    hit = (F.coalesce("furthest", "start") > F.col("start")) | (F.coalesce("nearest", "end") < F.col("end"))
    return seen.where(~(random & hit)).drop("furthest", "nearest")


def _pairs(strings: DataFrame, label: Column) -> DataFrame:
    """A row (label, a, b) for every two neighbouring characters of ``value``."""
    split = strings.select(label.alias("label"), F.regexp_extract_all("value", F.lit("(?s)."), F.lit(0)).alias("chars")).where(F.size("chars") > 1)
    rest = F.size("chars") - 1
    both = F.arrays_zip(F.slice("chars", F.lit(1), rest).alias("a"), F.slice("chars", F.lit(2), rest).alias("b"))
    return split.select("label", F.explode(both).alias("x")).select("label", "x.a", "x.b")


def markov_counts(samples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit both models on rows (value, random): counts of character pairs and of first characters, by label.

    Both results have a row for each pair or character at most.
    """
    pairs = _pairs(samples, F.col("random"))
    n = [F.count_if("label").alias("random"), F.count_if(~F.col("label")).alias("ordinary")]
    return pairs.groupBy("a", "b").agg(*n), pairs.groupBy("a").agg(*n)


def log_ratios(strings: DataFrame, counts: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Rows (hash, ratio): the log-likelihood ratio of random to ordinary for distinct rows with a ``value``, by its ``xxhash64``."""
    by_pair, by_first = counts
    kinds = ("random", "ordinary")
    total = by_first.agg(*(F.coalesce(F.sum(x), F.lit(0)).alias(x) for x in kinds)).first()
    pairs = _pairs(strings, F.xxhash64("value")).groupBy("label", "a", "b").agg(F.count("*").alias("n"))
    for key, table in ((["a", "b"], by_pair), (["a"], by_first), (["b"], by_first.withColumnRenamed("a", "b"))):
        named = table.select(*key, *(F.col(x).alias(f"{x}_{''.join(key)}") for x in kinds))
        pairs = pairs.join(F.broadcast(named), key, "left")  # a row for each pair or character of the alphabet
    pairs = pairs.fillna(0, [f"{x}_{k}" for x in kinds for k in ("ab", "a", "b")])
    alone = {x: (F.col(f"{x}_b") + 1) / (total[x] + _ALPHABET) for x in kinds}
    chance = [(F.col(f"{x}_ab") + _PRIOR * alone[x]) / (F.col(f"{x}_a") + _PRIOR) for x in kinds]
    return pairs.groupBy(F.col("label").alias("hash")).agg(F.sum(F.col("n") * (F.log(chance[0]) - F.log(chance[1]))).alias("ratio"))


def made_keys(spark: SparkSession, n: int) -> DataFrame:
    """Rows (value) of ``n`` random strings: both kinds of base 64, letters and digits, hexadecimal, and capitals and digits."""
    digest = F.sha2(F.col("id").cast("string").cast("binary"), 512)
    base64 = F.base64(F.unhex(digest))
    plain = F.translate(base64, "+/=", "")
    kinds = [F.translate(base64, "=", ""), F.translate(base64, "+/=", "-_"), plain, F.substring(digest, 1, 64), F.upper(plain)]
    return spark.range(n).select(F.element_at(F.array(*kinds), (F.col("id") % len(kinds) + 1).cast("int")).alias("value"))


def ordinary_strings(texts: DataFrame) -> DataFrame:
    """Distinct rows (value) of neighbouring words of ``text``, joined in each of the usual ways.

    Words of 20 characters or more are left out, since they may be keys.
    """
    short = F.filter(F.regexp_extract_all("text", F.lit(r"[A-Za-z0-9]+"), F.lit(0)), lambda w: F.length(w) < 20)
    words = texts.select(short.alias("words")).where(F.size("words") > 0)

    def joined(i: Column) -> Column:
        some = F.slice("words", i * 4 + 1, F.lit(4))
        ways = [F.array_join(some, x) for x in JOINTS[:-1]] + [F.array_join(F.transform(some, lambda w: F.initcap(w)), JOINTS[-1])]
        return F.element_at(F.array(*ways), (i % len(JOINTS) + 1).cast("int"))

    every = F.sequence(F.lit(0), ((F.size("words") - 1) / 4).cast("int"))
    return words.select(F.explode(F.transform(every, joined)).alias("value")).distinct()


def find_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_ratio: float = LEAST_RATIO,
    sample_strings: int = SAMPLE_STRINGS, sample_docs: int = SAMPLE_DOCS, samples: DataFrame | None = None,
) -> DataFrame:
    """One row per document: its id and ``spans``, an array of (start, end, kind) ordered by start and kind.

    ``start`` and ``end`` count characters, end exclusive; ``kind`` indexes
    ``KINDS``.  Random strings are reported where no pattern has matched.
    Null and empty texts have no spans; repeated rows have equal ones.
    ``samples`` (value, random) replaces the strings taken from ``docs``.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    path = work_path(spark, "matches")
    texts.select("id", F.xxhash64("id", "text").alias("of"), _pieces(F.coalesce("text", F.lit(""))).alias("pieces")).write.parquet(path)
    found = spark.read.parquet(path)
    path = work_path(spark, "spans")
    _spans(found).write.parquet(path)
    spans = spark.read.parquet(path)
    random = F.col("kind") == KINDS.index("random")

    if samples is None:
        by_hash = F.xxhash64("value")
        secret = spans.where(~random & (F.length("value") >= 20)).select("value").distinct().orderBy(by_hash).limit(sample_strings)
        chosen = texts.select(F.xxhash64("id").alias("chosen")).distinct().orderBy("chosen").limit(sample_docs)
        some = texts.join(F.broadcast(chosen), F.xxhash64("id") == F.col("chosen"), "left_semi")  # at most ``sample_docs`` hashes
        usual = ordinary_strings(some).join(secret, "value", "left_anti").orderBy(by_hash).limit(sample_strings)
        rules = spark.range(1).select(F.explode(F.array(*(F.repeat(F.lit(c), F.lit(RULE)) for c in RULES))).alias("value"))
        secret, usual = secret.union(made_keys(spark, sample_strings)), usual.union(rules)
        path = work_path(spark, "samples")
        secret.withColumn("random", F.lit(True)).unionByName(usual.withColumn("random", F.lit(False))).write.parquet(path)
        samples = spark.read.parquet(path)
    strings = spans.where(random).select("value").distinct()
    likely = log_ratios(strings, markov_counts(samples)).where(F.col("ratio") > least_ratio)
    more = spans.where(random).join(likely, F.xxhash64("value") == F.col("hash"), "left_semi")
    kept = spans.where(~random).union(more).groupBy("of").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("kept"))
    in_order = F.transform("kept", lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind")))
    listed = F.coalesce(in_order, F.array().cast("array<struct<start:int,end:int,kind:int>>"))
    return found.select("id", "of").join(kept, "of", "left").select(F.col("id").alias(id_col), listed.alias("spans"))
