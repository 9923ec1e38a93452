"""Incremental secret scanning across all text versions, never scanning the same content twice.

Uses only Spark's built-in functions.
"""

import hashlib
import json
import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.frames import fits_broadcast, create_literal_df
from starmart.operators.joins import lookup_join, split_by_bloom_filter
from starmart.storage.files import Location, overwrite_writer

_SCANNED_SCHEMA = "blob binary, rules array<string>"
_FINDINGS_SCHEMA = "blob binary, rule string, start long, end long, secret_start long"


@dataclass(frozen=True)
class SecretRule:
    """A Java regex whose leftmost non-overlapping matches are reported as findings of ``kind``.

    ``secret_group`` captures the secret itself and must end where the match ends. Matches whose
    secret is shorter than ``min_length`` characters are dropped. The pattern must not match the
    empty string.
    """

    kind: str
    pattern: str
    secret_group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A hash of the rule's fields, so that an edited rule is rerun on all content."""
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        secret_group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
# PEM private key headers, signed JSON web tokens, and passwords in URLs.
FORMAT_RULES = (
    SecretRule("private_key", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", secret_group=1),
)
ALL_RULES = BASE_RULES + FORMAT_RULES


class SecretLedger:
    """A folder-backed record of which blobs were scanned by which rules, and their findings.

    A blob is a text's content, identified by its SHA-256. Neither texts nor secrets are stored.
    Each scan writes a subfolder that is committed only once its findings are complete, so an
    interrupted scan can simply be rerun.
    """

    def __init__(self, folder: Location):
        self._folder = folder
        self._spark = folder.spark

    def scan(
        self,
        versions: DataFrame,
        path_cols: Sequence[str] = ("doc_id",),
        rules: Sequence[SecretRule] = ALL_RULES,
    ) -> DataFrame:
        """Return the ``path_cols`` of each row of ``versions`` and the ``spans`` found in its text.

        A span has a ``kind`` and the code point offsets ``start``, ``end`` (exclusive) and
        ``secret_start``. Spans are sorted by start, then by rule order. Only (blob, rule) pairs
        missing from the ledger are scanned; the rest reuse recorded findings. If the unscanned
        blobs are too many to broadcast, a Bloom filter keeps scanned texts out of the shuffle.

        Texts are never truncated. Null and empty texts have no spans. Each input row produces one
        output row, even with null or duplicate paths, and empty input produces no rows. Columns
        other than ``path_cols`` and ``text`` are ignored.
        """
        rules = list(dict.fromkeys(rules))
        run_dir = self._folder / f"scan-{uuid.uuid4().hex}"
        text = F.coalesce("text", F.lit("")).alias("text")
        blob = F.unhex(F.sha2(text, 256)).alias("blob")
        path_blobs = self._store(
            versions.select(F.struct(*path_cols).alias("path"), blob), run_dir / "paths"
        )
        unscanned = self._store(self._unseen(path_blobs, rules), run_dir / "scanned")

        texts = versions.select(blob, text)
        if fits_broadcast(unscanned):
            texts = texts.join(unscanned, "blob", "semi")
        elif self._finished_scans():
            texts, _already_scanned = split_by_bloom_filter(texts, unscanned, ["blob"])
        pending = texts.dropDuplicates(["blob"]).join(unscanned, "blob")
        self._store(_scan_blobs(pending, rules), run_dir / "findings")

        with_spans = lookup_join(path_blobs, self._spans_by_blob(rules), "blob")
        return with_spans.select(
            "path.*", F.coalesce("spans", F.array()).alias("spans")
        )

    def scanned_pairs(self) -> DataFrame:
        """Return one row per recorded scan of a ``blob`` by a ``rule`` version."""
        return self._recorded("scanned", _SCANNED_SCHEMA).select(
            "blob", F.explode("rules").alias("rule")
        )

    def _store(self, df: DataFrame, folder: Location) -> DataFrame:
        overwrite_writer(df).mode("errorifexists").save(folder.path)
        return self._spark.read.schema(df.schema).parquet(folder.path)

    def _finished_scans(self) -> list[Location]:
        run_dirs = (
            self._folder / f"scan-{name}" for name in self._folder.names("scan-")
        )
        return [run_dir for run_dir in run_dirs if (run_dir / "findings").is_finished()]

    def _recorded(self, table: str, schema: str) -> DataFrame:
        paths = [(run_dir / table).path for run_dir in self._finished_scans()]
        if not paths:
            return create_literal_df(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(*paths)

    def _unseen(self, path_blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
        """Return the blobs that still need scanning, each with its missing rule versions."""
        scans = self._recorded("scanned", _SCANNED_SCHEMA).groupBy("blob")
        scanned = scans.agg(F.flatten(F.collect_list("rules")).alias("seen"))
        required_rules = F.lit([rule.version for rule in rules])
        missing_rules = F.array_except(
            required_rules, F.coalesce("seen", F.array())
        ).alias("rules")
        blobs = path_blobs.select("blob").distinct().join(scanned, "blob", "left")
        return blobs.select("blob", missing_rules).filter(F.size("rules") > 0)

    def _spans_by_blob(self, rules: Sequence[SecretRule]) -> DataFrame:
        rule_pos = F.array_position(
            F.lit([rule.version for rule in rules]), F.col("rule")
        )
        findings = self._recorded("findings", _FINDINGS_SCHEMA).withColumn(
            "number", rule_pos.cast("int")
        )
        kind = F.element_at(F.lit([rule.kind for rule in rules]), F.col("number"))
        span = F.struct(kind.alias("kind"), "start", "end", "secret_start").alias(
            "span"
        )
        sorted_spans = F.sort_array(F.collect_set(F.struct("start", "number", span)))
        return (
            findings.filter("number > 0")
            .groupBy("blob")
            .agg(sorted_spans["span"].alias("spans"))
        )


def _match_lengths(rule: SecretRule) -> Column:
    """For each match, return the lengths of the preceding gap, the match and its secret."""

    def string_lengths(texts: Column) -> Column:
        return F.transform(texts, lambda text: F.length(text))

    pattern = F.lit(rule.pattern)
    lengths = F.arrays_zip(
        string_lengths(F.split("text", rule.pattern)).alias("gap"),
        string_lengths(F.regexp_extract_all("text", pattern, 0)).alias("length"),
        string_lengths(F.regexp_extract_all("text", pattern, rule.secret_group)).alias(
            "secret"
        ),
    )
    return F.when(
        F.array_contains("rules", rule.version) & F.rlike("text", pattern), lengths
    )


def _scan_blobs(pending: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan each blob with its pending rules, deriving offsets from a running sum of lengths."""
    scans = (
        F.struct(
            F.lit(rule.version).alias("rule"),
            F.lit(rule.min_length).alias("least"),
            _match_lengths(rule).alias("matches"),
        )
        for rule in rules
    )
    matches = pending.select("blob", F.inline(F.array(*scans))).select(
        "blob", "rule", "least", F.posexplode("matches").alias("number", "match")
    )
    match, end = F.col("match"), F.col("end")
    match_window = Window.partitionBy("blob", "rule").orderBy("number")
    with_offsets = matches.withColumn(
        "end", F.sum(match.gap + match.length).over(match_window)
    )
    return with_offsets.filter(match.secret >= F.col("least")).select(
        "blob",
        "rule",
        (end - match.length).alias("start"),
        "end",
        (end - match.secret).alias("secret_start"),
    )
