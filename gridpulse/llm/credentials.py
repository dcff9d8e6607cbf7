"""Find credentials in every version of a corpus, scanning each content once.

Contents are addressed by their SHA-256.  A ledger remembers which rules have
been applied to which content, so a later run scans only new contents and new
rule versions; findings are joined back to every row that holds the content.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm.tables import documents, new_folder, stored


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` whose group ``value`` has ``least`` characters.

    ``sieve`` is a pattern that occurs in every text with a finding; texts
    without it are passed over quickly.
    """

    kind: str
    pattern: str
    value: int = 0
    least: int = 1
    sieve: str = ""

    @property
    def version(self) -> str:
        text = "\n".join((self.kind, self.pattern, str(self.value), str(self.least)))
        return f"{self.kind}-{hashlib.sha256(text.encode()).hexdigest()[:16]}"


ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KEY_BEGIN = "-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
# To the END line, or without one over the key's own header fields and base64
# lines; a short line counts as the last one if nothing else stands on it.
# Possessive loops, since others can exhaust the stack on long keys.
PRIVATE_KEY = (
    KEY_BEGIN
    + "(?:(?:[^-]++|-(?!----))*+-----END [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
    + r"|(?:[\\\snr]*+(?:(?:Proc-Type|DEK-Info): [^\s\\]*+|(?:Version|Comment|Charset|Hash|MessageID): [^\r\n\\]*+))*+"
    + r"(?:[^A-Za-z0-9+/=]{0,16}+[A-Za-z0-9+/=]{16,}+)*+"
    + r"(?:[^A-Za-z0-9+/=\r\n]{0,8}+(?:\r?\n)?+[^A-Za-z0-9+/=\r\n]{0,8}+[A-Za-z0-9+/=]{1,15}+(?![^\r\n\\\"']))?+)"
)
BASE_RULES = (
    SecretRule("assign", ASSIGNED, value=2, least=6, sieve=ASSIGNED.replace("-]+)", "-]{6,})")),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
RULES = BASE_RULES + (
    SecretRule("code_host", "gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_bot", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    SecretRule("private_key", PRIVATE_KEY, sieve=KEY_BEGIN),
)
SPAN = "struct<start:bigint,position:int,end:bigint,kind:string,rule:string>"


def rule_spans(text: Column, rule: SecretRule, position: int) -> Column:
    """Spans of one rule in a text, in code points, end exclusive.

    The parts between the matches and the matches themselves add up to the
    text, so their lengths give the positions.
    """
    pattern = F.lit(rule.pattern)
    steps = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, 0), F.length).alias("found"),
        F.transform(F.regexp_extract_all(text, pattern, rule.value), F.length).alias("value"),
    )

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + step["gap"]
        end = start + step["found"]
        span = F.struct(
            start.alias("start"), F.lit(position).alias("position"), end.alias("end"),
            F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("rule"),
        )
        spans = F.when(step["value"] >= rule.least, F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct(F.coalesce(end, start).alias("at"), spans.alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")
    found = F.aggregate(steps, F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("spans")), add)["spans"]
    return F.when(text.rlike(rule.sieve or rule.pattern), found).otherwise(none)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame | None:
    """What earlier runs scanned: blob_id, rules, spans; None before the first."""
    try:
        return spark.read.schema(f"blob_id string, rules array<string>, spans array<{SPAN}>").parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def scan_new_contents(texts: DataFrame, ledger: str, rules: tuple[SecretRule, ...] = RULES) -> None:
    """Apply to each distinct content the rules that it has not seen yet.

    ``texts`` has blob_id and text.  Copies meet in partial aggregation before
    the shuffle, so a content that many rows share makes one row per task.
    Runs that overlap may record a content twice, which changes no finding.
    """
    versions = F.array(*(F.lit(rule.version) for rule in rules))
    blobs = texts.groupBy("blob_id").agg(F.first("text").alias("text"))
    known = read_ledger(texts.sparkSession, ledger)
    if known is None:
        pending = blobs.withColumn("rules", versions)
    else:
        seen = known.groupBy("blob_id").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen"))
        left = F.array_except(versions, F.coalesce("seen", F.array().cast("array<string>")))
        pending = blobs.join(seen, "blob_id", "left").select("blob_id", "text", left.alias("rules")).where(F.size("rules") > 0)
    text = F.col("text")
    found = [
        F.when(F.array_contains("rules", rule.version), rule_spans(text, rule, position)).otherwise(F.array().cast(f"array<{SPAN}>"))
        for position, rule in enumerate(rules)
    ]
    pending.select("blob_id", "rules", F.concat(*found).alias("spans")).write.mode("append").parquet(ledger)


def find_secrets(versions: DataFrame, ledger: str | None = None, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """All columns of ``versions`` with ``secret_spans``, sorted by start.

    ``versions`` holds a ``text`` column and any others, one row per path or
    historical version.  ``ledger`` is the folder that remembers scanned
    contents between runs; without it a fresh one is used.  A null text has
    the findings of an empty one: none.  Repeated rows each get the findings.
    """
    spark = versions.sparkSession
    ledger = ledger or new_folder(spark, "secret_ledger")
    content = F.coalesce("text", F.lit(""))
    blob_id = F.sha2(content, 256)
    scan_new_contents(versions.select(blob_id.alias("blob_id"), content.alias("text")), ledger, rules)
    current = F.array(*(F.lit(rule.version) for rule in rules))
    spans = F.filter(F.col("spans"), lambda s: F.array_contains(current, s["rule"]))
    findings = (
        read_ledger(spark, ledger)
        .select("blob_id", spans.alias("spans"))
        .where(F.size("spans") > 0)
        .groupBy("blob_id")
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("secret_spans"))
    )
    findings = stored(findings.withColumnRenamed("blob_id", "_blob_id"), "secret_findings")
    joined = versions.drop("secret_spans").withColumn("_content_id", blob_id).join(findings, F.col("_content_id") == F.col("_blob_id"), "left")
    kept = [c for c in versions.columns if c != "secret_spans"]
    return joined.select(*kept, F.coalesce("secret_spans", F.array().cast(f"array<{SPAN}>")).alias("secret_spans"))


def mask_secrets(text: Column, spans: Column) -> Column:
    """The text with every span replaced by ``<secret>``; overlapping spans
    share one mark."""

    def add(state: Column, span: Column) -> Column:
        gap = F.substring(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        parts = F.when(span["start"] >= state["at"], F.concat(state["parts"], F.array(gap, F.lit("<secret>")))).otherwise(state["parts"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), parts.alias("parts"))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("parts"))
    rest = lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(text, (state["at"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, add, rest)).otherwise(text)


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def corpus_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts per basic kind, a digest of their
    places and all spans."""
    found = find_secrets(documents(spark, tables_dir).select("doc_id", "text")).drop("text")
    spans = F.col("secret_spans")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    base = F.filter(spans, lambda s: s["position"] < len(BASE_RULES))
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(span_text(base), 256).alias("base_sha256"),
        span_text(spans).alias("spans"),
    )
