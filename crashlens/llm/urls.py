"""Decide which web addresses to crawl or keep, by rules and by a learnt model.

Rules name a host and the start of a path and decide first.  The rest is
judged by logistic regression on hashed character n-grams of host and path,
fitted on a small labelled table of addresses.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.logistic import SparseRows, chances, fit_logistic
from crashlens.llm.url_labels import labelled_urls
from crashlens.llm.words import mix, utf8, with_text_column

#: Lengths of the n-grams and the number of hash slots they share.
LENGTHS, SLOTS = (3, 4, 5), 1 << 16
#: Penalty on the weights, chosen on held-out addresses of the default labels.
PENALTY = 0.1
#: Labelled addresses that the model is fitted on, at most.
SAMPLE = 10_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host and the path of a url; both are empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, url.substr(F.instr(url, "://") + 3, F.length(url))).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"\A([^/?#]*)", 1), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict; null where none fits.

    A rule is a host with the start of a path, such as ``example.org/es/``,
    and a verdict.  It fits the host and all its subdomains.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, decides in sorted(rules, key=lambda x: len(x[0])):
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decides).otherwise(verdict)
    return rule, verdict


def _slots(addresses: pa.Array) -> list[np.ndarray]:
    """The hash slots of each address's character n-grams."""
    data, bounds = utf8(addresses)
    out = []
    values = [np.zeros(len(data), np.uint64) for _ in LENGTHS]
    for n, own in zip(LENGTHS, values):
        for k in range(min(n, len(data))):
            own[: len(data) - k] = own[: len(data) - k] * np.uint64(257) + data[k:]
        own[:] = mix(own + np.uint64(n << 56)) % np.uint64(SLOTS)
    for a, b in zip(bounds[:-1], bounds[1:]):
        out.append(np.unique(np.concatenate([own[a : max(a, b - n + 1)] for n, own in zip(LENGTHS, values)])).astype(np.int64))
    return out


def fit_urls(labelled: DataFrame, sample: int = SAMPLE) -> tuple[np.ndarray, float]:
    """Weights of the hash slots and a bias from rows (address, blocked); at most ``sample`` distinct ones are used."""
    rows = labelled.select(F.col("address").cast("string"), F.col("blocked").cast("int")).dropna().distinct()
    rows = rows.orderBy(F.xxhash64("address"), "address", "blocked").limit(sample).toArrow()
    slots = SparseRows(_slots(rows.column("address").combine_chunks())) if rows.num_rows else SparseRows([])
    weights, _, bias = fit_logistic(slots, rows.column("blocked").to_numpy().astype(float), SLOTS, l2=PENALTY)
    return weights, bias


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], labelled: DataFrame | None = None, id_col: str = "page_id", url_col: str = "url", sample: int = SAMPLE) -> DataFrame:
    """One row per page: id, host, path, the rule that decided, verdict and ``p_block``.

    ``rules`` are (host with start of path, ``allow`` or ``block``); the
    longest that fits decides.  Otherwise the page is blocked if the model
    gives it a probability over one half.  The model learns from ``labelled``
    (address, blocked), by default the table of :mod:`crashlens.llm.url_labels`.
    Null urls and those without ``://`` have an empty host and path, fit no
    rule and are judged by the model's bias alone.  Repeated rows are judged
    alike.
    """
    host, path = host_and_path(F.coalesce(F.col(url_col).cast("string"), F.lit("")))
    parsed = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    parsed = parsed.select("*", rule.alias("rule"), verdict.alias("decided"), F.concat("host", "path").alias("address"))
    weights, bias = fit_urls(labelled_urls(pages.sparkSession) if labelled is None else labelled, sample)

    def start():
        return lambda addresses, _: {"p": chances(SparseRows(_slots(addresses)).sums(weights) + bias).tolist()}

    judged = with_text_column(parsed, "address", "found", "p double", start, ["id", "host", "path", "rule", "decided"])
    learnt = F.when(F.col("found.p") > 0.5, "block").otherwise("allow")
    return judged.select(F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("decided", learnt).alias("verdict"), F.col("found.p").alias("p_block"))
