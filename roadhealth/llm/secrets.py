"""Secret scanning judged by ownership: a credential that many owners publish in many repositories is an
example, one that few hold looks live."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadhealth.llm.text import text_or_empty
from roadhealth.workspace import materialize


@dataclass(frozen=True)
class SecretKind:
    """A pattern without capturing groups of its own but for the value, which ends the match.

    ``value_group`` is the group that holds the credential (0: the whole match); matches whose value has
    fewer than ``min_chars`` characters are dropped after matching, so they still use up their text.
    """

    name: str
    pattern: str
    min_chars: int
    value_group: int = 0


KINDS = (
    SecretKind(
        "assign",
        r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]"""
        r"""|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        1,
    ),
    SecretKind("access", r"AKIA[A-Z0-9]+", 20),
    SecretKind("hex", r"[0-9a-f]{24,}", 24),
    SecretKind("provider", r"(?:gh[pousr]_|glpat-|xox[abprs]-)[A-Za-z0-9-]+", 26),
)
#: The kinds that every scan reports; the others add to them.
BASE_KINDS = ("assign", "access", "hex")
#: Values that documentation uses in place of a credential.
PLACEHOLDER = r"(?i)example|changeme|placeholder|your[_-]?|xxxx|^(.)\1*$"
MASK = "[SECRET]"
#: Owners and repositories from which on a value counts as a published example; a leaked one may well reach a few.
EXAMPLE_OWNERS = 5
EXAMPLE_REPOSITORIES = 10


#: Elements folded together; folding a whole long array would copy what it has so far for every element.
_FOLDED = 256


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it inside other functions."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _before_each(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For every element, what ``combine`` makes of 0 and all elements before it, in time that grows with the array."""

    def fold(part: Column, start: Column) -> Column:
        none = F.array().cast("array<bigint>")
        step = F.aggregate(
            part, F.struct(start.alias("at"), none.alias("out")),
            lambda acc, n: F.struct(combine(acc["at"], n).alias("at"), F.concat(acc["out"], F.array(acc["at"])).alias("out")),
        )
        return step["out"]

    def in_parts(parts: Column) -> Column:
        wholes = F.transform(parts, lambda part: F.aggregate(part, F.lit(0).cast("bigint"), combine))
        starts = fold(wholes, F.lit(0).cast("bigint"))
        return _bound(starts, lambda known: F.flatten(F.transform(parts, lambda part, i: fold(part, F.get(known, i)))))

    def cut(all_numbers: Column) -> Column:
        last = F.greatest(F.floor((F.size(all_numbers) - 1) / _FOLDED), F.lit(0)).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(all_numbers, i * _FOLDED + 1, F.lit(_FOLDED)))

    return _bound(_bound(numbers, cut), in_parts)


def _spans_of(text: Column, kind: SecretKind, rank: int) -> Column:
    """The kind's matches as an array of structs; ``byte_end`` is in bytes of the text, other places in code points."""
    # The lazy lead-in before each match gives the match's place: leads and matches add up to offsets. \G ties
    # each lead-in to the end of the last match; else the text after the last one is searched from every start.
    located = rf"(?s)\G(.*?)({kind.pattern})"
    leads = F.regexp_extract_all(text, F.lit(located), F.lit(1))
    matches = F.regexp_extract_all(text, F.lit(located), F.lit(2))

    def places(length: Callable[[Column], Column], pairs: Column) -> Column:
        steps = F.transform(pairs, lambda p: (length(p["lead"]) + length(p["match"])).cast("bigint"))
        return _before_each(steps, lambda a, b: a + b)

    def spans(pairs: Column, chars: Column, octets: Column) -> Column:
        def span(pair: Column, i: Column) -> Column:
            start = F.get(chars, i).cast("int") + F.length(pair["lead"])
            byte_end = F.get(octets, i).cast("int") + F.octet_length(pair["lead"]) + F.octet_length(pair["match"])
            return F.struct(
                start.alias("start"), F.lit(rank).alias("rank"), (start + F.length(pair["match"])).alias("end"),
                F.lit(kind.name).alias("kind"), F.regexp_extract(pair["match"], kind.pattern, kind.value_group).alias("value"),
                byte_end.alias("byte_end"),
            )

        return F.transform(pairs, span)

    found = _bound(
        F.arrays_zip(leads.alias("lead"), matches.alias("match")),
        lambda pairs: _bound(
            places(F.length, pairs), lambda chars: _bound(places(F.octet_length, pairs), lambda octets: spans(pairs, chars, octets))
        ),
    )
    long_enough = F.filter(found, lambda s: F.length(s["value"]) >= kind.min_chars)
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,value:string,byte_end:int>>")
    return F.when(text.rlike(kind.pattern), long_enough).otherwise(none)


def find_spans(text: Column, kinds: Sequence[SecretKind] = KINDS) -> Column:
    """Candidate secrets of the whole text by start, then by kind as listed.

    Array of (start, rank, end, kind, value, byte_end); ends are exclusive. Kinds may overlap. Empty for a null text.
    The time grows with the text and its candidates, however many one text holds.
    """
    body = text_or_empty(text)
    return F.array_sort(F.concat(*[_spans_of(body, kind, rank) for rank, kind in enumerate(kinds)]))


def ownership(candidates: DataFrame, value_hash: str, document: str, owner: str, repository: str) -> DataFrame:
    """Distinct owners and repositories per candidate hash, over the whole corpus.

    Copies of one ``document`` (a digest of its text) are one use, by the first owner and repository in order:
    whoever copies a document does not choose its credentials. Counting goes level by level (document,
    repository, owner, hash), each with partial sums inside the tasks, so a candidate copied into a third of
    all documents is reduced before it is shuffled. A null owner or repository counts as one owner or
    repository of its own.
    """
    return (
        candidates.groupBy(value_hash, document)
        .agg(F.min(F.struct(F.col(owner).alias("owner"), F.col(repository).alias("repository"))).alias("_use"))
        .select(value_hash, F.col("_use.owner").alias(owner), F.col("_use.repository").alias(repository))
        .groupBy(value_hash, owner, repository)
        .agg(F.count(F.lit(1)).alias("n_uses"))
        .groupBy(value_hash, owner)
        .agg(F.count(F.lit(1)).alias("n_repositories"), F.sum("n_uses").alias("n_uses"))
        .groupBy(value_hash)
        .agg(
            F.count(F.lit(1)).alias("n_owners"),
            F.sum("n_repositories").alias("n_repositories"),
            F.sum("n_uses").alias("n_uses"),
        )
    )


def scan_secrets(
    documents: DataFrame,
    owner: Column,
    repository: Column,
    key: str = "doc_id",
    text: str = "text",
    kinds: Sequence[SecretKind] = KINDS,
    example_owners: int = EXAMPLE_OWNERS,
    example_repositories: int = EXAMPLE_REPOSITORIES,
) -> DataFrame:
    """Per document its candidate secrets, each with its owners and repositories and whether it looks live.

    ``spans`` is an array of (start, rank, end, kind, value_from, value_to, n_owners, n_repositories, live), by
    start, then kind; the value's own place is in bytes. A candidate looks live unless its value is a placeholder or at least ``example_owners``
    owners hold it in at least ``example_repositories`` repositories, copies of one text counted once. Credentials leave the scan only as offsets. Every row of ``documents`` gets a row, with an
    empty array when it has no text or no candidate; rows that repeat a key share their candidates' verdicts.
    """
    found = materialize(
        documents.select(
            F.col(key).alias("_key"), owner.alias("_owner"), repository.alias("_repository"), F.md5(F.col(text)).alias("_document"),
            F.transform(
                find_spans(F.col(text), kinds),
                lambda s: F.struct(
                    s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"),
                    (s["byte_end"] - F.octet_length(s["value"])).alias("value_from"), s["byte_end"].alias("value_to"), F.sha2(s["value"], 256).alias("hash"),
                    s["value"].rlike(PLACEHOLDER).alias("placeholder"),
                ),
            ).alias("_spans"),
        ).withColumn("_row", F.monotonically_increasing_id()),
        "secrets",
    )
    candidates = found.filter(F.size("_spans") > 0).select("_row", "_document", "_owner", "_repository", F.explode("_spans").alias("s"))
    counts = ownership(candidates.withColumn("_hash", F.col("s.hash")), "_hash", "_document", "_owner", "_repository")
    widespread = (F.col("n_owners") >= example_owners) & (F.col("n_repositories") >= example_repositories)
    live = ~widespread & ~F.col("s.placeholder")
    judged = (
        candidates.join(counts, F.col("s.hash") == F.col("_hash"))
        .groupBy("_row")
        .agg(
            F.array_sort(
                F.collect_list(
                    F.struct("s.start", "s.rank", "s.end", "s.kind", "s.value_from", "s.value_to", "n_owners", "n_repositories", live.alias("live"))
                )
            ).alias("spans")
        )
    )
    empty = F.array().cast(judged.schema["spans"].dataType)
    return found.join(judged, "_row", "left").select(F.col("_key").alias(key), F.coalesce("spans", empty).alias("spans"))


def mask_live(text: Column, spans: Column, mask: str = MASK) -> Column:
    """The text with the values of live-looking spans replaced by ``mask``; overlapping values share one mask."""
    live = F.filter(spans, lambda s: s["live"])
    by_place = F.array_sort(F.transform(live, lambda s: F.struct(s["value_from"].alias("start"), s["value_to"].alias("end"))))

    def splice(octets: Column, values: Column, masked: Column) -> Column:
        """``masked`` tells, for every value, how far the values before it reach."""
        def piece(value: Column, i: Column) -> Column:
            upto = F.get(masked, i).cast("int")
            gap = F.substring(octets, upto + 1, value["start"] - upto).cast("string")
            return F.when(value["start"] >= upto, F.concat(gap, F.lit(mask))).otherwise("")

        last = F.array_max(F.transform(values, lambda v: v["end"]))
        return F.concat(F.array_join(F.transform(values, piece), ""), F.substring(octets, last + 1, F.length(octets)).cast("string"))

    spliced = _bound(
        text.cast("binary"),
        lambda octets: _bound(
            by_place,
            lambda values: _bound(
                _before_each(F.transform(values, lambda v: v["end"].cast("bigint")), lambda a, b: F.greatest(a, b)),
                lambda masked: splice(octets, values, masked),
            ),
        ),
    )
    return F.when(F.size(live) > 0, spliced).otherwise(text)


def mask_live_secrets(documents: DataFrame, owner: Column, repository: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with live-looking credentials masked in the text; every row and column stays.

    Rows that repeat a key must be equal. Only the documents with a live-looking credential are joined.
    """
    found = scan_secrets(documents, owner, repository, key, text)
    leaks = found.filter(F.exists("spans", lambda s: s["live"])).select(F.col(key).alias("_key"), F.col("spans").alias("_leaks"))
    marked = documents.join(leaks.dropDuplicates(["_key"]), F.col(key) == F.col("_key"), "left")
    masked = F.when(F.col("_leaks").isNull(), F.col(text)).otherwise(mask_live(F.col(text), F.col("_leaks")))
    return marked.withColumn(text, masked).select(*documents.columns)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
