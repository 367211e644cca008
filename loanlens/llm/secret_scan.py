"""Find secrets in texts, scanning each distinct content once per version of the rules.

Every version of every document is addressed by the SHA-256 of its text. A ledger on shared
storage holds, per content and rules version, the spans found. A scan reads only contents that
the ledger does not know for the current rules, adds them, and joins the findings back to all
paths. The text itself moves once, to the one row that carries a new content.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.batches import documents, map_batches
from loanlens.session import fresh_folder

# Kind, pattern, and the least length of the group that must reach it (0: the whole match).
# Runs that fall short are dropped after matching, so they still hide what they cover.
RULES = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
    ("key_block", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]{0,40}PRIVATE KEY-----)?", 0, 1),
)
BASE_KINDS = ("assign", "access", "hex")
KINDS = tuple(kind for kind, *_ in RULES)
RULES_VERSION = hashlib.sha256(repr(RULES).encode()).hexdigest()[:16]

# Cheap tests that a text must pass before a pattern is worth running.
KEYWORDS = re.compile("passw|secret|token|api_?key", re.ASCII)
LONG_HEX = re.compile(r"[0-9a-f]{32}")

SPANS = "array<struct<kind:string,start:int,end:int>>"
LEDGER_SCHEMA = f"blob binary, rules string, spans {SPANS}"
_COMPILED = {kind: (re.compile(pattern, re.ASCII), group, least) for kind, pattern, group, least in RULES}


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every finding, ordered by start and then by kind as listed in RULES."""
    likely = {
        "assign": KEYWORDS.search(text.lower()), "access": "AKIA" in text, "hex": LONG_HEX.search(text),
        "key_block": "PRIVATE KEY-----" in text,
    }
    found = []
    for order, kind in enumerate(KINDS):
        if likely[kind]:
            pattern, group, least = _COMPILED[kind]
            found += [(m.start(), order, m.end()) for m in pattern.finditer(text) if len(m[group]) >= least]
    return [(KINDS[order], start, end) for start, order, end in sorted(found)]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    scanned: set[bytes] = set()  # rows repeated as a whole meet in one task
    for batch in batches:
        texts = dict(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        new = [blob for blob in texts if blob not in scanned]
        scanned.update(new)
        spans = [[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(texts[blob])] for blob in new]
        yield pa.RecordBatch.from_arrays(
            [pa.array(new, pa.binary()), pa.array([RULES_VERSION] * len(spans), pa.string()), pa.array(spans, pa.list_(kind))],
            names=["blob", "rules", "spans"])


def new_ledger(spark: SparkSession, folder: str) -> str:
    """Start an empty ledger in the new folder ``folder``."""
    spark.createDataFrame([], LEDGER_SCHEMA).write.parquet(folder)
    return folder


def scan_versions(versions: DataFrame, ledger: str) -> DataFrame:
    """Findings for every row of ``versions`` (path, text): its path, blob and spans.

    ``path`` may have any type, be null or repeat. A null text counts as empty. Rows with equal
    text share one scan. Contents new to the ledger are added to it.
    """
    spark = versions.sparkSession
    rows = versions.select("path", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("blob", F.unhex(F.sha2("text", 256)))
    paths = rows.select("path", "blob")
    known = spark.read.schema(LEDGER_SCHEMA).parquet(ledger).where(F.col("rules") == RULES_VERSION)
    carriers = (
        paths.groupBy("blob").agg(F.min("path").alias("carrier"))
        .join(known.select("blob"), "blob", "left_anti")
        .select(F.col("blob").alias("new_blob"), "carrier")
    )
    # Building the hash table on the narrow side spares a sort of the texts.
    new = rows.join(carriers.hint("shuffle_hash"),
                    (F.col("blob") == F.col("new_blob")) & F.col("path").eqNullSafe(F.col("carrier")), "left_semi")
    map_batches(new.select("blob", "text"), _scan, LEDGER_SCHEMA).write.mode("append").parquet(ledger)
    found = (spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
             .where((F.col("rules") == RULES_VERSION) & (F.size("spans") > 0))
             .dropDuplicates(["blob"]).select("blob", "spans"))
    none = F.array().cast(SPANS)
    return paths.join(found, "blob", "left").select("path", "blob", F.coalesce("spans", none).alias("spans"))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_digests(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts per kind, a digest of the basic findings, and all spans."""
    docs = documents(spark, root).select(F.col("doc_id").alias("path"), "text")
    found = scan_versions(docs, new_ledger(spark, fresh_folder(spark, "secret-ledger")))

    def of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        F.col("path").alias("doc_id"), *[of(k).alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"),
    )


def redact(docs: DataFrame, ledger: str, mark: str = "[REDACTED]") -> DataFrame:
    """Replace every secret in ``text`` by ``mark``; all rows and columns stay.

    Rows are matched by their text's content, so null or repeated document ids do no harm.
    """
    found = (scan_versions(docs.select(F.lit(None).cast("long").alias("path"), "text"), ledger)
             .where(F.size("spans") > 0).dropDuplicates(["blob"])
             .select(F.col("blob").alias("_blob"), F.col("spans").alias("_spans")))
    # Walk the spans in order; what an earlier span covers is not written again.
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    cut = F.aggregate(
        "_spans", start,
        lambda a, s: F.when(s["start"] >= a["at"], F.struct(
            F.concat(a["out"], F.substr("text", a["at"] + 1, s["start"] - a["at"]), F.lit(mark)).alias("out"),
            s["end"].alias("at")))
        .otherwise(F.struct(a["out"].alias("out"), F.greatest(a["at"], s["end"]).alias("at"))),
        lambda a: F.concat(a["out"], F.substr("text", a["at"] + 1)))
    blob = F.unhex(F.sha2("text", 256))
    joined = docs.join(found, blob == F.col("_blob"), "left")
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(cut)
    return joined.select(*[text.alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns])
