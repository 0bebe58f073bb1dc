"""Entity resolution for author names.

Spellings that differ only in case, spacing, accents or word order share a normalized ``form`` and resolve
to the same person. An abbreviated form such as ``j doe`` could be Jane or John. It is matched to the full
form with which it shares the most institutions and co-authors, excluding any that appears on the same
work. It stays unmatched if there is no such evidence or the top two candidates tie.

Each full form has exactly one abbreviated form, so evidence is joined many-to-one. This avoids pairwise
name comparisons, however common a family name is.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    bit_count,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    explode,
    lit,
    lower,
    min_by,
    struct,
    trim,
    upper,
    when,
)

from tarnhouse.functions.person_names import fold, abbreviate_name, tokenize_name
from tarnhouse.graph.teams import Network, build_neighbour_bitsets
from tarnhouse.operators.relational import (
    descending_order,
    filter_not_null,
    top_k_per_group,
)
from tarnhouse.operators.skew import join_skewed, with_group_aggregates
from tarnhouse.operators.work_versions import current_works
from tarnhouse.runtime.literals import create_literal_dataframe
from tarnhouse.runtime.scratch import materialize, materialize_with_metrics

_NAME_FORM_COLUMNS = ("form", "initial_form")


def resolve_author_names(raw: DataFrame) -> DataFrame:
    """Resolve the author names on current works to people, returning one row per ``author_name``.

    ``person`` is that person's most frequent full spelling, and ``matched_by`` is the match type:
    ``itself``, ``spelling`` or ``evidence``. ``works`` counts the works under this spelling, and
    ``person_works`` counts the distinct works across all the person's ``spellings``.
    """
    mentions = materialize(_extract_mentions(raw), "mentions")
    spellings = materialize(_normalize_distinct_names(mentions), "spellings")
    mentions = materialize(
        join_skewed(
            mentions,
            spellings.select("author_name", *_NAME_FORM_COLUMNS),
            ["author_name"],
        ),
        "mentions",
    )

    expansions = _resolve_initial_forms(mentions, spellings)
    identity = coalesce("full_form", "form").alias("identity")
    mentions_by_identity = join_skewed(mentions, expansions, ["form"], "left").groupBy(
        identity
    )
    person_works = materialize(
        mentions_by_identity.agg(count_distinct("work_id").alias("person_works")),
        "person-works",
    )

    is_evidence_match = col("full_form").isNotNull()
    sort_key = struct(
        is_evidence_match,
        -col("works"),
        _name_format_penalty(col("author_name")),
        "author_name",
    )
    resolved_spellings = spellings.join(expansions, "form", "left").select(
        "*", identity
    )
    with_person_stats = with_group_aggregates(
        resolved_spellings,
        ["identity"],
        preferred=F.min(sort_key),
        spellings=count("*"),
    )
    canonical_name = col("preferred.author_name")
    matched_by = (
        when(is_evidence_match, "evidence")
        .when(canonical_name == col("author_name"), "itself")
        .otherwise("spelling")
    )
    return with_person_stats.join(person_works, "identity").select(
        "author_name",
        canonical_name.alias("person"),
        matched_by.alias("matched_by"),
        "works",
        "spellings",
        "person_works",
    )


def _extract_mentions(raw: DataFrame) -> DataFrame:
    authorships = current_works(raw, "authorships").select(
        "work_id", explode("authorships").alias("authorship")
    )
    mentions = authorships.select(
        "work_id",
        col("authorship.author.display_name").alias("author_name"),
        col("authorship.institutions.display_name").alias("institutions"),
    )
    return filter_not_null(mentions, "author_name")


def _normalize_distinct_names(mentions: DataFrame) -> DataFrame:
    """Normalize each distinct name once. A name with no letters is used unchanged as its ``form``."""
    names = mentions.groupBy("author_name").agg(
        count_distinct("work_id").alias("works")
    )
    words = col("words")
    form = when(array_size(words) > 0, array_join(words, " ")).otherwise(
        col("author_name")
    )
    tokenized = names.withColumn("words", tokenize_name(fold("author_name")))
    return tokenized.select(
        "author_name",
        "works",
        form.alias("form"),
        abbreviate_name(words).alias("initial_form"),
    )


def _resolve_initial_forms(mentions: DataFrame, spellings: DataFrame) -> DataFrame:
    """Map each abbreviated ``form`` to its ``full_form``. Only names that occur both abbreviated and in full are scored."""
    by_initial_form = filter_not_null(spellings, "initial_form").groupBy("initial_form")
    ambiguous_forms = by_initial_form.agg(
        (bool_or(_is_abbreviated()) & ~bool_and(_is_abbreviated())).alias("mixed")
    ).filter("mixed")
    ambiguous_forms, metrics = materialize_with_metrics(
        ambiguous_forms, "open-initials", forms=count("*")
    )
    if not metrics["forms"]:
        return create_literal_dataframe(
            mentions.sparkSession, [], "form STRING, full_form STRING"
        )
    ambiguous_mentions = materialize(
        join_skewed(mentions, ambiguous_forms, ["initial_form"], "semi"),
        "doubtful-mentions",
    )
    return materialize(
        _select_unambiguous_matches(_score_candidates(ambiguous_mentions, mentions)),
        "expansions",
    )


def _score_candidates(ambiguous_mentions: DataFrame, mentions: DataFrame) -> DataFrame:
    """Count the institutions and co-authors ``shared`` by each candidate full form and its abbreviated form."""
    features = materialize(
        _institution_bitsets(ambiguous_mentions).unionByName(
            _coauthor_bitsets(ambiguous_mentions, mentions)
        ),
        "clues",
    )
    abbreviated_features = features.filter(_is_abbreviated()).select(
        "initial_form", "clue", col("bits").alias("their_bits")
    )
    matches = features.filter(~_is_abbreviated()).join(
        abbreviated_features, ["initial_form", "clue"]
    )
    shared_count = F.sum(bit_count(col("bits").bitwiseAND(col("their_bits")))).alias(
        "shared"
    )

    join_keys = ["work_id", "initial_form"]
    cooccurring = ambiguous_mentions.filter(~_is_abbreviated()).join(
        ambiguous_mentions.filter(_is_abbreviated()), join_keys, "semi"
    )
    return (
        matches.groupBy(*_NAME_FORM_COLUMNS)
        .agg(shared_count)
        .join(cooccurring.select("form").distinct(), "form", "anti")
    )


def _institution_bitsets(ambiguous_mentions: DataFrame) -> DataFrame:
    """Encode each form's institutions as single-bit bitsets."""
    affiliations = filter_not_null(
        ambiguous_mentions.select(
            *_NAME_FORM_COLUMNS, explode("institutions").alias("institution")
        ),
        "institution",
    )
    feature_key = concat_ws(" ", lit("at"), lower(trim("institution"))).alias("clue")
    return affiliations.select(
        *_NAME_FORM_COLUMNS, feature_key, lit(1).cast("bigint").alias("bits")
    ).distinct()


def _coauthor_bitsets(ambiguous_mentions: DataFrame, mentions: DataFrame) -> DataFrame:
    """Encode all co-authors of each form as bitsets of up to 64 bits."""
    same_work_mentions = mentions.join(
        ambiguous_mentions.select("work_id"), "work_id", "semi"
    )
    # Each collected set is bounded by the number of authors on one work.
    authors_by_work = same_work_mentions.groupBy("work_id").agg(
        collect_set("form").alias("forms")
    )
    coauthors = build_neighbour_bitsets(
        Network.of(authors_by_work, "forms")
    ).withColumnRenamed("member", "form")
    feature_key = concat_ws(" ", lit("with"), "home", "word").alias("clue")
    return coauthors.join(
        ambiguous_mentions.select(*_NAME_FORM_COLUMNS).distinct(), "form"
    ).select(*_NAME_FORM_COLUMNS, feature_key, "bits")


def _select_unambiguous_matches(scores: DataFrame) -> DataFrame:
    """Return the highest-scoring ``full_form`` for each abbreviated ``form``, dropping ties and zero scores."""
    top_two = top_k_per_group(
        scores.filter("shared > 0"),
        ["initial_form"],
        descending_order("shared", "form"),
        2,
    )
    best_matches = top_two.groupBy("initial_form").agg(
        min_by("form", "place").alias("full_form"),
        ((count("*") == 1) | (F.max("shared") > F.min("shared"))).alias("clear"),
    )
    return best_matches.filter("clear").select(
        col("initial_form").alias("form"), "full_form"
    )


def _is_abbreviated() -> Column:
    return col("form") == col("initial_form")


def _name_format_penalty(name: Column) -> Column:
    """Penalize untrimmed, upper-case and "Last, First" names, as a tie-breaker for equally frequent spellings."""
    format_issues = (name != trim(name), name == upper(name), name.contains(","))
    return sum(issue.cast("int") for issue in format_issues)
