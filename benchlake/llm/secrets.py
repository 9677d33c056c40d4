"""Incremental secret scanning backed by a ledger of scanned blobs, using only DataFrame functions.

Each version of each path is content-addressed by the SHA-256 of its text. The ledger records the rule versions each
blob was scanned with, and their findings. A run scans only the (blob, rule version) pairs missing from the ledger,
then joins the findings back to all paths. The ledger stores offsets, never the secrets themselves.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    expr,
    flatten,
    inline,
    length,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)

from benchlake.llm.corpus import content_hash, let, text_or_empty
from benchlake.operators.frames import create_literal_df
from benchlake.operators.joins import hot_key_join
from benchlake.session import release, stage, stage_and_count
from benchlake.sources.files import exists

LEDGER_SCHEMA = """blob binary, rule_versions array<string>,
    findings array<struct<rule_version: string, start: bigint, end: bigint>>"""


@dataclass(frozen=True)
class Rule:
    """A detection rule that reports each leftmost match of `pattern` as a finding of type `kind`.

    `pattern` is a Java regular expression that must not match the empty string. A match is dropped if its
    `value_group` is shorter than `least_length`. Texts that don't contain `keyword` are skipped.
    """

    kind: str
    pattern: str
    keyword: str = ""
    value_group: int = 0
    least_length: int = 0

    @property
    def version(self) -> str:
        """Hash of the rule's fields, so that editing a rule triggers a rescan."""
        return sha256(repr(astuple(self)).encode()).hexdigest()[:16]


GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        least_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}", "AKIA"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# The published formats of widely used credentials.
RULES = (
    *GENERIC_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]*-----END [A-Z ]*PRIVATE KEY-----)?",
        "PRIVATE KEY",
    ),
    Rule("github", r"\bgh[oprsu]_[A-Za-z0-9]{36,}", "_"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}", "xox"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}", ".eyJ"),
    Rule("url_password", r"(?<=://)[^\s:/@]+:[^\s/@]{3,}(?=@)", "://"),
)


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Read the ledger (one row per blob scan), or return an empty DataFrame if it doesn't exist yet."""
    return (
        spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
        if exists(spark, ledger_path)
        else create_literal_df(spark, [], LEDGER_SCHEMA)
    )


def _find_matches(rule: Rule) -> Column:
    """Return the rule's matches in `text`, or null if there are none or the rule is skipped.

    Each match's `advance` is its end offset relative to the end of the previous match.
    """
    pattern = lit(rule.pattern)

    def build_match_struct(match: Column, gap: Column) -> Column:
        value = (
            regexp_extract(match, rule.pattern, rule.value_group)
            if rule.value_group
            else match
        )
        return struct(
            lit(rule.version).alias("rule_version"),
            length(match).alias("length"),
            (length(gap) + length(match)).alias("advance"),
            (length(value) >= rule.least_length).alias("passes"),
        )

    def zip_with_gaps(matches: Column) -> Column:
        gaps = F.slice(split("text", pattern), 1, size(matches))
        return when(size(matches) > 0, zip_with(matches, gaps, build_match_struct))

    should_scan = array_contains("rule_versions", rule.version) & col("text").contains(
        rule.keyword
    )
    return when(should_scan, let(regexp_extract_all("text", pattern, 0), zip_with_gaps))


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan `blobs` (blob, rule_versions, text) into ledger rows. Shuffles match and gap lengths, never the text."""
    matches = flatten(array_compact(array(*map(_find_matches, rules))))
    scans = (
        blobs.select("blob", "rule_versions", matches.alias("matches"))
        .repartition("blob")
        .dropDuplicates(["blob"])
    )
    match_window = Window.partitionBy("blob", "match.rule_version").orderBy("pos")
    with_offsets = scans.select(
        "blob", "rule_versions", posexplode_outer("matches").alias("pos", "match")
    ).withColumn(
        "end",
        F.sum("match.advance").over(
            match_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    finding = expr(
        "if(match.passes, struct(match.rule_version, end - match.length AS start, end), NULL)"
    )
    return with_offsets.groupBy("blob", "rule_versions").agg(
        collect_list(finding).alias("findings")
    )


def _update_ledger(
    hashed_texts: DataFrame, paths: DataFrame, ledger_path: str, rules: Sequence[Rule]
) -> None:
    """Scan blobs with pending rule versions and append the results to the ledger.

    Each blob is read from only one of its paths, so duplicate texts don't skew a single task.
    """
    scanned = (
        read_ledger(paths.sparkSession, ledger_path)
        .groupBy("blob")
        .agg(expr("flatten(array_agg(rule_versions)) done"))
    )
    blobs = (
        paths.groupBy("blob")
        .agg(F.min(xxhash64("path")).alias("holder"))
        .join(scanned, "blob", "left")
    )
    pending_versions = array_except(
        lit([rule.version for rule in rules]), coalesce("done", array())
    )
    pending_blobs, pending_count = stage_and_count(
        blobs.select("blob", "holder", pending_versions.alias("rule_versions")).where(
            "size(rule_versions) > 0"
        ),
        "true",
    )
    if pending_count:
        texts = hashed_texts.select("blob", xxhash64("path").alias("holder"), "text")
        _scan_blobs(texts.join(pending_blobs, ["blob", "holder"]), rules).write.mode(
            "append"
        ).parquet(ledger_path)
    release(pending_blobs)


def scan_for_secrets(
    versions: DataFrame,
    ledger_path: str,
    rules: Sequence[Rule] = RULES,
    path: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Scan `versions` incrementally, update the Parquet ledger at `ledger_path`, and return each row's findings.

    `path` lists the columns that identify a version, such as repository, file and commit. Each output row has those
    columns and `findings` (kind, start, end; in code points, end exclusive), sorted by start and then by position in
    `rules`. Findings from modified or removed rules are excluded. Ledger rows are self-contained, so an interrupted
    run is safe to retry.

    Null text is treated as empty. Each row's findings depend on its own text, even if its path is null or duplicated.
    Other columns are ignored, and empty input produces empty output.
    """
    if not rules:
        raise ValueError("give at least one rule")
    hashed_texts = versions.select(struct(*path), content_hash(), text_or_empty()).toDF(
        "path", "blob", "text"
    )
    paths = stage(hashed_texts.drop("text"))
    _update_ledger(hashed_texts, paths, ledger_path, rules)

    rule_index = array_position(
        lit([rule.version for rule in rules]), col("rule_version")
    ).cast("int")
    kind = element_at(lit([rule.kind for rule in rules]), rule_index)
    recorded = (
        read_ledger(versions.sparkSession, ledger_path)
        .select("blob", inline("findings"))
        .where(rule_index > 0)
    )
    findings = sort_array(
        collect_set(
            struct("start", rule_index.alias("number"), "end", kind.alias("kind"))
        )
    )
    joined = hot_key_join(
        paths,
        recorded.groupBy("blob").agg(findings.alias("found")),
        ["blob"],
        ["path"],
        "left",
    )
    return joined.selectExpr(
        "path.*",
        "transform(nvl(found, array()), f -> struct(f.kind, f.start, f.end)) findings",
    )
