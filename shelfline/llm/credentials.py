"""Secrets in texts, told apart by who else holds them.

A key in a tutorial is copied by everyone; a live key leaks from one owner.  Texts are
scanned for secret-looking spans, the hashes of what they hold are counted by distinct
repositories and owners over the whole corpus, and each span is judged by those counts.
Keywords, access keys and long hex numbers are reported either way.  Kinds that are easily
mistaken, such as a bare repeat of a value that a keyword introduces elsewhere, are reported
only where the counts judge them live.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.session import new_stage_root, stage

# Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ASSIGNED_CHARS = 6
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

# Kinds that are reported only if live, after the others.
MORE_KINDS = ("private_key", "url_password", "issued_key", "repeat")
PRIVATE_KEY = re.compile(r"-----BEGIN (?:[A-Z0-9]+ )*PRIVATE KEY(?: BLOCK)?-----"
                         r"((?:[^-]|-(?!----))*-----END (?:[A-Z0-9]+ )*PRIVATE KEY(?: BLOCK)?-----"
                         r"|(?:(?:\s|\\[nr])*[A-Za-z0-9+/=]{16,})+)")  # the second form is cut off before its end
URL_PASSWORD = re.compile(r"://[^\s:/?#@\"'<>]*:(?![$<{])([^\s/?#@\"'<>]+)@")
# How keys of well-known issuers begin, and what follows.
ISSUED = {
    "gh": r"gh[opsur]_[A-Za-z0-9]{36,}", "github_pat_": r"github_pat_[A-Za-z0-9_]{22,}", "glpat-": r"glpat-[A-Za-z0-9_-]{20,}",
    "xox": r"xox[abeoprs]-[A-Za-z0-9-]{10,}", "AIza": r"AIza[A-Za-z0-9_-]{35}", "_live_": r"[rs]k_live_[A-Za-z0-9]{16,}",
    "sk-": r"sk-[A-Za-z0-9_-]{20,}", "SG.": r"SG\.[A-Za-z0-9_-]{16,}\.[A-Za-z0-9_-]{16,}", "npm_": r"npm_[A-Za-z0-9]{36}",
    "hf_": r"hf_[A-Za-z0-9]{30,}", "ASIA": r"ASIA[A-Z0-9]{16,}",
}
ISSUED = {start: re.compile(rf"(?<![A-Za-z0-9_-]){pattern}") for start, pattern in ISSUED.items()}
# What may repeat an assigned value: the same characters, as a whole or after an equals sign.
VALUE = re.compile(r"[A-Za-z0-9+/_.=-]{6,}")
# Bits of the filter that finds possible repeats; a corpus with more values lets more through to the join.
FILTER_BITS = 1 << 26

# A value found with this many owners is a copied example.
COPIED_BY = 3


def find_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(start, kind number, end, secret) of each span, in order; offsets count code points."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in KEYWORDS):
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGNED_CHARS]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(found)


def find_more(text: str, base: list[tuple[int, int, int, str]], repeats: set[str]) -> list[tuple[int, int, int, str]]:
    """The spans of MORE_KINDS as ``find_spans`` gives its own, without those inside a span already found.

    ``repeats`` are the values of this text that may be assigned elsewhere.
    """
    found = []
    if "PRIVATE KEY" in text:
        found += [(m.start(), 0, m.end(), re.sub(r"\s|\\[nr]|-----.*", "", m[1])) for m in PRIVATE_KEY.finditer(text)]
    if "://" in text and "@" in text:
        found += [(m.start(1), 1, m.end(1), m[1]) for m in URL_PASSWORD.finditer(text)]
    for start, pattern in ISSUED.items():
        if start in text:
            found += [(m.start(), 2, m.end(), m[0]) for m in pattern.finditer(text)]
    if repeats:
        for m in VALUE.finditer(text):
            found += [(m.start() + at, 3, m.start() + at + len(v), v) for at, v in values_in(m[0]) if v in repeats]
    out, reach = [], 0  # how far the spans before this one go; repeats hide nothing
    for start, _, is_more, kind, end, secret in sorted((s[0], -s[2], more, *s[1:]) for more, spans in enumerate((base, found)) for s in spans):
        if is_more and end > reach:
            out.append((start, kind, end, secret))
        if not is_more or kind < MORE_KINDS.index("repeat"):
            reach = max(reach, end)
    return out


def values_in(run: str) -> list[tuple[int, str]]:
    """(offset, value) of what a run of value characters may repeat; full stops that end a sentence don't count."""
    run = run.rstrip(".")
    after = run.find("=") + 1
    return [(0, run)] + ([(after, run[after:])] if 0 < after <= len(run) - ASSIGNED_CHARS else [])


def fingerprint(secret: str) -> int:
    """A 64-bit hash, so that the secrets themselves are written nowhere."""
    return int.from_bytes(hashlib.blake2b(secret.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _assigned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        values = {fingerprint(s[3].rstrip(".")) for text in batch["text"] for s in find_spans(text or "") if s[1] == 0}
        yield pd.DataFrame({"hash": np.array(list(values), dtype=np.int64)})


def assigned_filter(docs: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """A bit for each assigned value of the corpus, at its hash modulo ``bits``; its size doesn't grow with the corpus."""
    place = F.pmod("hash", F.lit(bits))
    words = (docs.select("text").mapInPandas(_assigned, "hash long")
             .groupBy(F.expr(f"pmod(hash, {bits}L) div 32").alias("word"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (place % 32).cast("int"))).alias("set")).toPandas())
    out = np.zeros(bits // 32, dtype=np.uint32)
    out[words["word"].to_numpy(np.int64)] = words["set"].to_numpy(np.int64).astype(np.uint32)
    return out


def _scan(assigned: np.ndarray):
    """Base spans of each text, and for each value in it what the counts are to decide."""
    bits, any_assigned = len(assigned) * 32, bool(assigned.any())

    def known(value: str) -> bool:
        place = fingerprint(value) % bits
        return bool(assigned[place // 32] >> np.uint32(place % 32) & np.uint32(1))

    def scan_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, seen = [text or "" for text in batch.pop("text")], {}
            spans, held = [find_spans(text) for text in texts], []
            for text, base in zip(texts, spans):
                repeats = set()
                for run in set(VALUE.findall(text)) if any_assigned else ():
                    if run not in seen:
                        seen[run] = [v for _, v in values_in(run) if len(v) >= ASSIGNED_CHARS and known(v)]
                    repeats.update(seen[run])
                values = {}
                for _, kind, _, secret in base:
                    value = values.setdefault(fingerprint(secret.rstrip(".")), [0, False, []])
                    value[0] += 1
                    value[1] |= kind == 0
                for start, kind, end, secret in find_more(text, base, repeats):
                    values.setdefault(fingerprint(secret), [0, False, []])[2].append({"start": start, "kind": kind, "end": end})
                held.append([{"hash": h, "n_base": n, "assigned": a, "more": more} for h, (n, a, more) in values.items()])
            for number, kind in enumerate(KINDS):
                batch[f"n_{kind}"] = [sum(s[1] == number for s in found) for found in spans]
            batch["base_spans"] = [",".join(f"{KINDS[k]}:{start}:{end}" for start, k, end, _ in found) for found in spans]
            batch["held"] = held
            yield batch

    return scan_batches


def scan(docs: DataFrame, owner: str = "source", copied_by: int = COPIED_BY) -> DataFrame:
    """Secret-looking spans of every document and how many of them look live.

    Doc_id, n_assign, n_access, n_hex, base_spans (``kind:start:end`` of those three kinds,
    comma-joined, ends exclusive), spans (those and the live ones of MORE_KINDS, by start and kind), n_copied
    (spans whose value ``copied_by`` or more owners hold), n_live (the others) and
    most_repositories (documents that hold the most common value).  A value's holders are all
    documents with it, bare repeats included.  A null text is empty.  A null owner is an owner.
    Repeated rows are judged alike and each come back.
    """
    narrow = docs.select("doc_id", F.col(owner).cast("string").alias("owner"), "text")
    found = stage(narrow.mapInPandas(_scan(assigned_filter(docs)), "doc_id long, owner string, n_assign long, n_access long, "
                                     "n_hex long, base_spans string, held array<struct<hash: long, n_base: long, assigned: boolean, "
                                     "more: array<struct<start: int, kind: int, end: int>>>>")
                  .withColumn("row", F.monotonically_increasing_id()), f"{new_stage_root(docs.sparkSession)}/spans")
    held = found.select("row", "doc_id", "owner", F.inline("held"))
    spread = (held.groupBy("hash", "owner").agg(F.countDistinct("doc_id").alias("repositories"), F.max("assigned").alias("assigned"))
              .groupBy("hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"),
                                   F.max("assigned").alias("known")))
    # A repeat must be assigned somewhere: the filter alone lets a few other values through.
    live = F.col("owners") < copied_by
    more = F.filter("more", lambda s: live & ((s["kind"] < MORE_KINDS.index("repeat")) | F.col("known")))
    judged = (held.join(spread, "hash").withColumn("more", more).filter("n_base > 0 or size(more) > 0").groupBy("row")
              .agg(F.sum(F.when(live, 0).otherwise(F.col("n_base"))).alias("n_copied"),
                   F.sum(F.when(live, F.col("n_base") + F.size("more")).otherwise(0)).alias("n_live"),
                   F.max("repositories").alias("most_repositories"),
                   F.array_sort(F.flatten(F.collect_list("more"))).alias("more")))
    names = F.array(*[F.lit(k) for k in (*KINDS, *MORE_KINDS)])

    def base_span(span):
        kind, start, end = (F.split(span, ":")[n] for n in range(3))
        return F.struct(start.cast("int").alias("start"), (F.array_position(names, kind) - 1).cast("int").alias("kind"), end.cast("int").alias("end"))

    base = F.transform(F.filter(F.split("base_spans", ","), lambda s: s != ""), base_span)
    added = F.transform("more", lambda s: F.struct(s["start"].alias("start"), (s["kind"] + len(KINDS)).alias("kind"), s["end"].alias("end")))
    spans = F.transform(F.array_sort(F.concat(base, F.coalesce(added, F.filter(base, lambda s: F.lit(False))))), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string")))
    return (found.join(judged, "row", "left")
            .select("doc_id", "n_assign", "n_access", "n_hex", "base_spans",
                    F.array_join(spans, ",").alias("spans"),
                    "n_copied", "n_live", "most_repositories")
            .fillna(0, ["n_copied", "n_live", "most_repositories"]))
