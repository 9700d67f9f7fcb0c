"""Incremental secret scanning across all versions of all texts.

Each version's text is a blob, content-addressed by its SHA-256. A ledger records which rule
versions have scanned each blob, along with their findings. A run scans only the (blob, rule
version) pairs missing from the ledger, appends the results, and joins the findings back to every
path that references the blob. Duplicate and unchanged files therefore only need hashing, and
editing a rule triggers a rescan for that rule only.

The ledger is an append-only Parquet directory. It stores offsets, never the secrets themselves,
and tolerates duplicate entries from retried or concurrent runs.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.balanced import salted_left_join
from skyledger.llm.words import text_or_empty, text_slices
from skyledger.scratch import materialize, stored
from skyledger.sources.filesystem import FileSystem

REDACTED = "[REDACTED]"

_LEDGER_SCHEMA = "blob binary, rules array<string>, found array<struct<rule:string, start:int, end:int>>"
_FINDINGS_TYPE = pa.list_(
    pa.struct({"rule": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


@dataclass(frozen=True)
class Rule:
    """A regex rule for leftmost, non-overlapping matches with ``group`` at least ``min_length`` long."""

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]}"

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the (start, end) code point offsets of each match, with ``end`` exclusive."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span()
            for match in matches
            if len(match[self.group]) >= self.min_length
        ]


# Generic secret patterns: assignments to sensitive names, access key ids and long hex strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Publicly documented credential formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:\s+[A-Za-z0-9+/=]{16,})*"
        r"(?:[A-Za-z0-9+/=\s]{0,32}-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    Rule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("bearer", r"Bearer [\w.~+/=-]{20,}"),
    Rule("url_password", r"://[^\s/:@]+:[^\s/@]{6,}@"),
)

RULES = BASE_RULES + FORMAT_RULES


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ledger: one row per ``blob`` and run, with the ``rules`` applied and spans ``found``."""
    FileSystem(spark, folder).make_folder(folder)
    return spark.read.schema(_LEDGER_SCHEMA).parquet(folder)


def _path_and_blob_columns(
    path_cols: Sequence[str], text_col: str
) -> tuple[Column, Column]:
    content_hash = F.unhex(F.sha2(text_or_empty(text_col), 256))
    return F.struct(*path_cols).alias("path"), content_hash.alias("blob")


def _find_unscanned_blobs(
    paths: DataFrame, ledger: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return blobs that need scanning, with their pending ``rules`` and one ``path`` to read from."""
    applied_rules = ledger.groupBy("blob").agg(
        F.flatten(F.collect_set("rules")).alias("seen")
    )
    rule_versions = F.lit([rule.version for rule in rules])
    return (
        paths.groupBy("blob")
        .agg(F.min("path").alias("path"))
        .join(applied_rules, "blob", "left")
        .select(
            "blob",
            "path",
            F.coalesce(F.array_except(rule_versions, "seen"), rule_versions).alias(
                "rules"
            ),
        )
        .filter(F.size("rules") > 0)
    )


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    rules_by_version = {rule.version: rule for rule in rules}

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk] for batch in batches for chunk in text_slices(batch["text"])
        ):
            findings = [
                [
                    (version, *span)
                    for version in pending
                    for span in rules_by_version[version].spans(text)
                ]
                for text, pending in zip(
                    rows["text"].to_pylist(), rows["rules"].to_pylist()
                )
            ]
            yield rows.select(["blob", "rules"]).append_column(
                "found", pa.array(findings, _FINDINGS_TYPE)
            )

    return blobs.select("blob", "rules", "text").mapInArrow(
        scan_batches, _LEDGER_SCHEMA
    )


def _current_findings(ledger: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the findings of the current rule versions per blob, omitting blobs with none."""
    rank = F.array_position(
        F.lit([rule.version for rule in rules]), F.col("rule")
    ).cast("int")
    spans = F.array_sort(F.collect_set(F.struct("start", rank.alias("rank"), "end")))

    def to_finding(span: Column) -> Column:
        kind = F.element_at(F.lit([rule.kind for rule in rules]), span["rank"])
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    matches = ledger.select("blob", F.inline("found")).filter(rank > 0)
    return matches.groupBy("blob").agg(F.transform(spans, to_finding).alias("findings"))


def scan_versions(
    versions: DataFrame,
    ledger_dir: str,
    path_cols: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Update the ledger and return each row's ``path``, ``blob`` and ``findings``.

    ``path`` is a struct of ``path_cols``, such as a file name and a revision. Each finding has a
    ``kind``, ``start`` and ``end``; findings are sorted by start, then by position in ``rules``.
    Null text is treated as empty, and texts are never truncated. Duplicate rows are preserved,
    paths may be null, and other columns are ignored.
    """
    spark = versions.sparkSession
    key_cols = _path_and_blob_columns(path_cols, text_col)
    paths = materialize(versions.select(*key_cols))
    unscanned = stored(
        _find_unscanned_blobs(paths, read_ledger(spark, ledger_dir), rules),
        "unseen-blobs",
    )
    if not unscanned.isEmpty():
        texts = versions.select(*key_cols, text_or_empty(text_col).alias("text"))
        _scan_blobs(texts.join(unscanned, ["blob", "path"]), rules).write.parquet(
            ledger_dir, "append"
        )
    findings = _current_findings(read_ledger(spark, ledger_dir), rules)
    return salted_left_join(paths, findings, "blob", spread_by="path").select(
        "path", "blob", F.coalesce("findings", F.array()).alias("findings")
    )


def _redact(text: str, findings: list[dict]) -> str:
    segments, redacted_end = [], -1
    for finding in findings:
        if finding["start"] > redacted_end:
            segments.append(text[max(redacted_end, 0) : finding["start"]])
        redacted_end = max(redacted_end, finding["end"])
    return REDACTED.join([*segments, text[redacted_end:]])


def redact_secrets(
    documents: DataFrame,
    ledger_dir: str,
    path_cols: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Replace each ``scan_versions`` finding with ``[REDACTED]``, preserving all rows and columns.

    Overlapping or adjacent findings are merged. Null texts and texts without findings are unchanged.
    """

    @F.arrow_udf("string")
    def redact_udf(texts: pa.Array, findings: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), findings.to_pylist())
        return pa.array(
            [spans and _redact(text, spans) for text, spans in rows], pa.string()
        )

    scanned = scan_versions(documents, ledger_dir, path_cols, text_col, rules)
    flagged_paths = stored(
        scanned.filter(F.size("findings") > 0).distinct(), "leaking-paths"
    )
    text = F.col("row")[text_col]
    findings = F.col("findings")
    redacted_text = F.coalesce(
        redact_udf(F.when(findings.isNotNull(), text), findings), text
    )
    return (
        documents.select(
            F.struct("*").alias("row"), *_path_and_blob_columns(path_cols, text_col)
        )
        .join(flagged_paths, ["path", "blob"], "left")
        .select(F.col("row").withField(f"`{text_col}`", redacted_text).alias("row"))
        .select("row.*")
    )
