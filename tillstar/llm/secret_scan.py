"""Detect credentials and distinguish leaks from copied examples by owner count, using only built-in Spark functions.

Texts are scanned once. After that, only the spans and a SHA-256 of each candidate are stored or shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.arrays import let, cumulative_sum
from tillstar.operators.joins import LookupTable
from tillstar.sources.scratch import materialize

# Verdicts: COPIED has many owners; LIVE has few and looks random; INERT has few but does not look like a credential.
COPIED, LIVE, INERT = "copied", "live", "inert"

# Common placeholders used in place of real credentials.
_PLACEHOLDER_PATTERN = "(?i)example|sample|dummy|placeholder|changeme|redacted|your[_-]|xxxx|0000000|1234567|abcdefg"
_MIN_DISTINCT_CHARACTERS = 7


@dataclass(frozen=True)
class Detector:
    """Regex detector for values in capture `group` that have at least `min_length` characters and match `check`.

    The capture group must be at the end of the match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    check: str = ""

    def candidates(self, text: Column, rank: int) -> Column:
        """Return the valid leftmost non-overlapping matches. Spans are 0-based, end-exclusive code point offsets."""

        def parse_match(match: Column, end: Column) -> Column:
            def build_candidate(value: Column) -> Column:
                candidate = F.struct(
                    (end - F.length(match)).alias("start"),
                    F.lit(rank).alias("rank"),
                    F.lit(self.kind).alias("kind"),
                    (end - F.length(value)).alias("value_start"),
                    end.alias("end"),
                    F.sha2(value, 256).alias("secret_sha256"),
                    looks_live(value).alias("looks_live"),
                )
                return F.when(
                    (F.length(value) >= self.min_length) & value.rlike(self.check),
                    candidate,
                )

            return let(
                (
                    F.regexp_extract(match, self.pattern, self.group)
                    if self.group
                    else match
                ),
                build_candidate,
            )

        # Spark returns the matches and the gaps between them but no offsets, so derive offsets from cumulative lengths.
        def locate_matches(matches: Column) -> Column:
            gaps = F.when(
                F.size(matches) > 0,
                F.slice(F.split(text, self.pattern), 1, F.size(matches)),
            )
            strides = F.zip_with(
                gaps.otherwise(F.array()),
                matches,
                lambda gap, match: F.length(gap) + F.length(match),
            )
            return F.zip_with(matches, cumulative_sum(strides), parse_match)

        return F.array_compact(
            let(F.regexp_extract_all(text, F.lit(self.pattern), 0), locate_matches)
        )


# Formats worth reporting regardless of ownership: assignments, cloud access key IDs and hex strings.
KNOWN_FORMAT_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    Detector("access", r"AKIA[A-Z0-9]{14,}"),
    Detector("hex", r"[0-9a-f]{16,}"),
)

# Looser patterns that matter only for values with few owners: long mixed-case alphanumeric tokens and URL passwords.
HEURISTIC_DETECTORS = (
    Detector(
        "token",
        r"(?<![A-Za-z0-9+_-])[A-Za-z0-9+_-]{24,}",
        check=r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
    ),
    Detector("url", r"(?<=:)(?<=://[\w.%-]{1,64}:)[^\s:/@]{8,}(?=@)"),
)


def looks_live(value: Column) -> Column:
    """Check whether a value could be a working credential: varied characters, not a plain word, number or placeholder."""
    is_mixed = value.rlike("[A-Za-z]") & value.rlike("[0-9]|[a-z][A-Z]")
    return (
        is_mixed
        & value.rlike(_build_distinct_chars_pattern(_MIN_DISTINCT_CHARACTERS))
        & ~value.rlike(_PLACEHOLDER_PATTERN)
    )


def _build_distinct_chars_pattern(min_distinct: int) -> str:
    """Build a regex that requires `min_distinct` distinct characters and matches any value in constant memory."""
    backreferences = (
        "|".join(rf"\{group}" for group in range(1, count + 1))
        for count in range(1, min_distinct + 1)
    )
    return "^" + "".join(f"(.)(?:{seen})*+" for seen in backreferences)


@dataclass(frozen=True)
class SecretScanner:
    """Scan documents for secrets and classify them by ownership.

    `owner` and `repository` name the ownership columns; each repository belongs to one owner. A value is a copied
    example if it has at least `many_owners` owners, or appears in at least `many_repositories` repositories across
    multiple owners. A value with a single owner never counts as copied, however many repositories contain it.
    """

    owner: str = "source"
    repository: str = "doc_id"
    many_owners: int = 3
    many_repositories: int = 10
    detectors: Sequence[Detector] = KNOWN_FORMAT_DETECTORS + HEURISTIC_DETECTORS

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and `findings` for each row, with findings sorted by start offset, then detector order.

        A finding has `kind`, `start`, `value_start`, `end`, `secret_sha256`, the corpus-wide counts of `owners` and
        `repositories` for the value, and a `verdict`. Null text has no findings. Null counts as one owner, and as one
        repository per owner. Duplicate rows each get a result but do not increase the repository count.
        """
        text = F.coalesce("text", F.lit(""))
        scanned_df = materialize(
            docs.select(
                F.monotonically_increasing_id().alias("row"),
                "doc_id",
                F.col(self.owner).alias("owner"),
                F.col(self.repository).alias("repository"),
                F.concat(
                    *(
                        detector.candidates(text, rank)
                        for rank, detector in enumerate(self.detectors)
                    )
                ).alias("found"),
            )
        )
        candidates_df = scanned_df.select(
            "row", "doc_id", "owner", "repository", F.inline("found")
        )
        enriched_df = LookupTable(
            self._ownership(candidates_df), ["secret_sha256"], row_count="sightings"
        ).add_to(candidates_df)

        owners = F.col("owners")
        repositories = F.col("repositories")
        is_copied = (owners >= self.many_owners) | (
            (owners > 1) & (repositories >= self.many_repositories)
        )
        verdict = (
            F.when(is_copied, COPIED)
            .when(F.col("looks_live"), LIVE)
            .otherwise(INERT)
            .alias("verdict")
        )
        finding = F.struct(
            "kind",
            "start",
            "value_start",
            "end",
            "secret_sha256",
            owners,
            repositories,
            verdict,
        )
        sorted_findings = F.sort_array(
            F.collect_list(F.struct("start", "rank", finding.alias("finding")))
        )["finding"]
        flagged_df = (
            enriched_df.groupBy("row", "doc_id")
            .agg(sorted_findings.alias("findings"))
            .drop("row")
        )
        return flagged_df.union(
            scanned_df.filter(F.size("found") == 0).select("doc_id", F.array())
        )

    @staticmethod
    def _ownership(candidates_df: DataFrame) -> DataFrame:
        """Count owners, repositories and occurrences per value, aggregating in stages to avoid skew from hot keys."""
        by_repository = candidates_df.groupBy(
            "secret_sha256", "owner", "repository"
        ).count()
        by_owner = by_repository.groupBy("secret_sha256", "owner").agg(
            F.count("*").alias("repositories"), F.sum("count").alias("sightings")
        )
        totals = [F.sum(name).alias(name) for name in ("repositories", "sightings")]
        return by_owner.groupBy("secret_sha256").agg(
            F.count("*").alias("owners"), *totals
        )
