"""Information-theoretic PII sanitisation (based on Sánchez and Batet, 2016).

Email addresses, IP addresses, card numbers and phone numbers are the protected entities. Masking them is not
enough when a quasi-identifier in the same document, such as a name or postcode, reveals them. The fraction of an
entity's information content that a term discloses is estimated from corpus-wide co-occurrence as

    PMI(entity; term) / IC(entity) = log(p(entity | term) / p(entity)) / -log p(entity)

This is 0 for an unrelated term and 1 for one that never occurs without the entity. A term above the threshold is
generalised, or redacted if its generalised form still discloses too much. Only built-in Spark functions are used.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmetrics.llm.frames import (
    pack_row,
    count_below,
    bind_once,
    unpack_with_results,
    materialise_to_parquet,
)
from tripmetrics.llm.spans import find_spans, replace_spans
from tripmetrics.llm.text import text_or_empty
from tripmetrics.llm.tiles import join_tiled
from tripmetrics.operators.joins import join_lookup
from tripmetrics.session import checkpoint

# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows, without changing any match.
ENTITY_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM_KIND = "term"

# Pre-filter: every entity except an email address contains a match for this pattern.
_NUMBER_RUN = r"[0-9][\x20().0-9-]{6}"
_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_SPANS_TYPE = "array<struct<start: int, end: int, kind: string, replacement: string>>"

# Number of entities and terms from one text that are joined in a single task.
_TILE_SIZE = 2048

# Keeps rounding errors from pruning a term that lies on the threshold.
_EPSILON = 1e-9


def leading_part(term: Column) -> Column:
    """Generalise a term to its first half, three characters at most: ``1987`` to ``19*``, ``smithers`` to ``smi*``."""
    return F.concat(
        F.left(term, F.least(F.shiftright(F.length(term), 1), F.lit(3))), F.lit("*")
    )


@dataclass(frozen=True)
class RedactionPolicy:
    """Settings that control when a term reveals an entity and how it is replaced.

    A term co-occurs with an entity in every document that contains both, at any distance. It reveals the entity
    if it discloses more than ``max_disclosure`` and co-occurs in at least ``min_texts`` distinct texts. By default
    one text is enough, so a rare name in an entity's only document is replaced, but so is any equally rare word there.
    ``generalise`` maps a lower-case term to a broader one, for example via a taxonomy lookup. If it returns null,
    the term is redacted.
    """

    max_disclosure: float = 0.9
    min_texts: int = 1
    generalise: Callable[[Column], Column] = leading_part


def sanitise(
    documents: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Redact PII, adding or replacing ``spans`` and ``sanitised`` (the full ``text`` with those spans replaced).

    A span has a ``start`` and an exclusive ``end`` in code points, a ``kind`` and a ``replacement``. Entity spans
    come first, ordered by kind and start, and may overlap those of another kind. They are followed by all
    occurrences of terms that reveal an entity in that document. Documents without entities are unchanged.

    Null text is treated as empty. All rows and other columns are preserved. Duplicate rows get identical results
    and count towards the estimates, but not as distinct texts. Empty input returns an empty DataFrame.
    """
    texts = documents.select(
        "doc_id", pack_row(documents), text_or_empty("text").alias("text")
    )
    text, entities = F.col("text"), F.col("entities")
    may_contain_pii = text.contains("@") | text.rlike(_NUMBER_RUN)
    clean_texts = texts.filter(~may_contain_pii)
    candidate_texts = materialise_to_parquet(
        texts.filter(may_contain_pii)
        .withColumns({"digest": F.xxhash64(text), "entities": find_entities(text)})
        .withColumn(
            "blanked",
            replace_spans(text, entities, lambda _, width: F.repeat(F.lit(" "), width)),
        ),
        "suspects",
    )

    entity_texts = materialise_to_parquet(
        _get_texts_with_entities(candidate_texts, policy), "holders"
    )
    masked_corpus = clean_texts.select("text").union(candidate_texts.select("blanked"))
    revealing_terms = _find_revealing_terms(
        entity_texts, masked_corpus, documents.count(), policy
    )
    terms_by_text = revealing_terms.groupBy("digest").agg(
        F.concat_ws("\n", F.collect_set("term")).alias("revealing")
    )

    entity_spans = F.transform(
        entities,
        lambda entity: _make_span(
            entity, entity["kind"], _redaction_tag(entity["kind"])
        ),
    )
    redacted = (
        join_lookup(
            candidate_texts, checkpoint(terms_by_text), ["digest"], spread_by="doc_id"
        )
        .withColumn(
            "spans",
            F.concat(
                entity_spans,
                _find_term_spans(F.col("blanked"), F.col("revealing"), policy),
            ),
        )
        .select(
            "row",
            "spans",
            replace_spans(text, F.col("spans"), lambda span, _: span["replacement"]),
        )
    )
    unchanged = clean_texts.select(
        "row", F.array().cast(_SPANS_TYPE).alias("spans"), text.alias("sanitised")
    )
    return unpack_with_results(unchanged.union(redacted), "spans", "sanitised")


def find_entities(text: Column) -> Column:
    """Return the ``start``, ``end``, ``value`` and ``kind`` of each validated match, ordered by kind and start."""
    validators = {
        "email": lambda _: F.lit(True),
        "ip": _is_ip_address,
        "card": _is_card,
        "phone": _is_phone,
    }

    def find_by_kind(kind: str) -> Column:
        valid_matches = F.filter(
            find_spans(text, ENTITY_PATTERNS[kind]),
            lambda match: validators[kind](match["value"]),
        )
        return F.transform(
            valid_matches, lambda match: match.withField("kind", F.lit(kind))
        )

    return F.concat(*map(find_by_kind, ENTITY_PATTERNS))


def _get_texts_with_entities(
    candidate_texts: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Deduplicate texts with ``entities``, adding a ``copies`` count and their original and generalised ``terms``."""
    entity_hashes = F.array_distinct(
        F.transform("entities", lambda entity: F.xxhash64(_normalise_entity(entity)))
    )
    return (
        candidate_texts.filter(F.size("entities") > 0)
        .withColumn("entities", entity_hashes)
        .groupBy("digest", "blanked", "entities")
        .agg(F.count("*").alias("copies"))
        .select(
            "digest",
            "copies",
            "entities",
            _extract_term_forms(F.col("blanked"), policy).alias("terms"),
        )
    )


def _find_revealing_terms(
    entity_texts: DataFrame,
    masked_corpus: DataFrame,
    n_documents: int,
    policy: RedactionPolicy,
) -> DataFrame:
    """Return each text's ``digest`` with every ``term`` in it that reveals one of its entities.

    A pair's co-occurrence count cannot exceed the entity's document frequency. This gives each entity an upper bound
    (``ceiling``): terms with a higher document frequency cannot reveal it, so those pairs are pruned.
    """
    information_content = -F.log(F.col("with_entity") / n_documents)
    max_doc_freq = F.col("with_entity") * F.exp(
        (1 - policy.max_disclosure) * information_content + _EPSILON
    )
    mentions = materialise_to_parquet(
        _get_entity_mentions(entity_texts, policy).withColumn("ceiling", max_doc_freq),
        "mentions",
    )
    candidate_terms = materialise_to_parquet(
        _get_candidate_terms(entity_texts, mentions, masked_corpus, policy),
        "candidates",
    )
    cooccurrences = join_tiled(
        mentions.select(
            "digest",
            F.struct("entity", "with_entity", "ceiling", "copies").alias("mention"),
        ),
        candidate_terms.select(
            "digest", F.struct("term", "with_term").alias("candidate")
        ),
        ["digest"],
        _TILE_SIZE,
    ).select("digest", "mention.*", "candidate.*")
    cooccurrences = materialise_to_parquet(
        cooccurrences.filter("with_term <= ceiling").drop("ceiling"), "meetings"
    )

    pmi = F.log(F.col("with_both") / F.col("with_term")) + information_content
    revealing_pairs = (
        cooccurrences.groupBy("entity", "term", "with_entity", "with_term")
        .agg(F.sum("copies").alias("with_both"), F.count("*").alias("texts"))
        .filter(
            (F.col("texts") >= policy.min_texts)
            & (F.try_divide(pmi, information_content) > policy.max_disclosure)
        )
        .select("entity", "term")
    )
    return join_lookup(
        cooccurrences,
        checkpoint(revealing_pairs),
        ["entity", "term"],
        "left_semi",
        spread_by="digest",
    )


def _get_entity_mentions(entity_texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return each text's entities with their document frequencies.

    Entities that occur in exactly the same texts are revealed by the same terms, so only one representative is kept.
    A long list of addresses is therefore joined to its terms once rather than once per address.
    """
    mentions = entity_texts.select(
        "digest", "copies", F.explode("entities").alias("entity")
    )
    representatives = (
        mentions.groupBy("entity")
        .agg(
            F.sum("copies").alias("with_entity"),
            F.count("*").alias("texts"),
            F.bit_xor("digest").alias("digests"),
        )
        .filter(F.col("texts") >= policy.min_texts)
        .groupBy("with_entity", "texts", "digests")
        .agg(F.min("entity").alias("entity"))
        .select("entity", "with_entity")
    )
    return join_lookup(
        mentions, checkpoint(representatives), ["entity"], "inner", spread_by="digest"
    )


def _get_candidate_terms(
    entity_texts: DataFrame,
    mentions: DataFrame,
    masked_corpus: DataFrame,
    policy: RedactionPolicy,
) -> DataFrame:
    """Return each text's terms with their document frequencies, pruning those above its highest entity ``ceiling``."""
    max_doc_freqs = checkpoint(
        mentions.groupBy("digest").agg(F.max("ceiling").alias("ceiling"))
    )
    texts = join_lookup(
        entity_texts.select("digest", "terms"),
        max_doc_freqs,
        ["digest"],
        "inner",
        spread_by="digest",
    )
    text_terms = texts.select("digest", "ceiling", F.explode("terms").alias("term"))

    corpus_terms = masked_corpus.select(
        F.explode(_extract_term_forms(F.col("text"), policy)).alias("term")
    )
    doc_freqs = corpus_terms.groupBy("term").agg(F.count("*").alias("with_term"))
    relevant_freqs = checkpoint(
        doc_freqs.join(
            entity_texts.select(F.explode("terms").alias("term")).distinct(),
            "term",
            "left_semi",
        )
    )
    terms_with_freqs = join_lookup(
        text_terms, relevant_freqs, ["term"], "inner", spread_by="digest"
    )
    return terms_with_freqs.filter("with_term <= ceiling").drop("ceiling")


def _find_term_spans(
    masked_text: Column, revealing_terms: Column, policy: RedactionPolicy
) -> Column:
    """Return the spans of ``revealing_terms``, a newline-delimited list that includes revealing generalised forms."""

    def build_spans(sorted_terms: Column) -> Column:
        def is_revealing(term: Column) -> Column:
            return (
                F.coalesce(
                    F.get(sorted_terms, count_below(sorted_terms, term)), F.lit("")
                )
                == term
            )

        def to_span(word: Column) -> Column:
            generalised = policy.generalise(F.lower(word["value"]))
            kind = F.lit(TERM_KIND)
            return _make_span(
                word,
                kind,
                F.when(~bind_once(generalised, is_revealing), generalised).otherwise(
                    _redaction_tag(kind)
                ),
            )

        words = find_spans(masked_text, _TERM_PATTERN)
        return F.transform(
            F.filter(
                words, lambda word: bind_once(F.lower(word["value"]), is_revealing)
            ),
            to_span,
        )

    return F.when(
        revealing_terms.isNotNull(),
        bind_once(F.sort_array(F.split(revealing_terms, "\n")), build_spans),
    ).otherwise(F.array())


def _extract_term_forms(text: Column, policy: RedactionPolicy) -> Column:
    """Return the distinct lower-case terms in a text and their generalised forms."""
    terms = F.transform(
        F.array_distinct(F.regexp_extract_all(text, F.lit(_TERM_PATTERN), 0)),
        lambda word: F.lower(word),
    )
    all_forms = bind_once(
        terms,
        lambda originals: F.array_union(
            originals, F.transform(originals, lambda term: policy.generalise(term))
        ),
    )
    return F.array_compact(all_forms)


def _make_span(match: Column, kind: Column, replacement: Column) -> Column:
    bounds = match["start"].alias("start"), match["end"].alias("end")
    return F.struct(*bounds, kind.alias("kind"), replacement.alias("replacement"))


def _redaction_tag(kind: Column) -> Column:
    return F.concat(F.lit("["), F.upper(kind), F.lit("]"))


def _normalise_entity(entity: Column) -> Column:
    """Return a canonical entity key that ignores case and the separators in card and phone numbers."""
    value = F.when(
        entity["kind"].isin("card", "phone"), _extract_digits(entity["value"])
    ).otherwise(F.lower(entity["value"]))
    return F.concat(entity["kind"], value)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _is_card(value: Column) -> Column:
    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    reversed_digits = F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0)
    luhn_sum = F.aggregate(
        F.transform(reversed_digits, apply_luhn_weight),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.length(_extract_digits(value)).between(13, 19) & (luhn_sum % 10 == 0)
