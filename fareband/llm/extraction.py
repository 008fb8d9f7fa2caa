"""Extract the main text of web pages by inferring each host's template (based on Arasu and Garcia-Molina, 2003).

1. Tokenise each page. A token's *occurrence vector* holds its count on each page of its host. The vector is
   fingerprinted with two random projections, so no task has to collect all of a host's pages.
2. Group frequent tokens with the same vector into *equivalence classes*, since parts of a template co-occur.
3. Validate the classes. A valid class contains markup and, on nearly all its pages, is consistently ordered and
   nests within the other classes. The valid classes make up the template.
4. Assign the remaining content to the template's slots. The article consists of the slots inside the element that
   usually holds most of that content on this host.
"""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fareband.llm.arrays import text_slices
from fareband.llm.markup import Page
from fareband.llm.page_template import (
    Template,
    candidate_blocks,
    split_page,
    text_sizes,
)
from fareband.llm.staging import skew_aware_join, materialise
from fareband.operators.sizing import Measured

_BATCH_BYTES = 2 * 1024**2
# Fraction of its pages on which a valid class may be out of order, to tolerate malformed pages.
_MAX_MISMATCH_RATE = 0.05
# Small enough that the projection sums fit in 64 bits for a host with billions of pages.
_PAGE_HASH_RANGE = 2**24

_CLASS_COLUMNS = ("class_id", "n_pages", "repeats")
_TOKEN_TYPE = pa.struct(
    {"token": pa.int64(), "n": pa.int32(), "size": pa.int32(), "is_markup": pa.bool_()}
)
_OUTLINE_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "sequence": pa.list_(pa.int64()),
        "tokens": pa.list_(_TOKEN_TYPE),
    }
)
_SLOT_VALUE_TYPE = pa.struct({"slot": pa.string(), "text": pa.string()})
_EXTRACT_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "text": pa.string(),
        "other_slots": pa.list_(_SLOT_VALUE_TYPE),
    }
)


def extract_main_text(
    pages: DataFrame, *, min_pages: int = 4, min_share: float = 0.3
) -> DataFrame:
    """Extract each page's main text, returning ``(page_id, url, text, other_slots)`` for every input row.

    ``pages`` requires an integer ``page_id``, ``url`` and ``html``; other columns are ignored. ``text`` is the
    article and its title, with character references decoded and whitespace collapsed to single spaces.
    ``other_slots`` lists the page's other content, such as adverts and comments, as ``(slot, text)``. Template
    tokens must occur on at least ``min_pages`` and a fraction ``min_share`` of their host's distinct pages.

    HTML that is null or has no words yields empty text, and long HTML is never truncated. If the host is unknown or
    has no template, extraction falls back to the page's own markup. Duplicate pages count once for template
    inference, but each gets an output row. Ties between containers go to the first. Empty input returns no rows.
    """
    pages = pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        F.make_valid_utf8("html").alias("html"),
        _host(),
    )
    templates = infer_templates(pages, min_pages=min_pages, min_share=min_share)
    return skew_aware_join(pages, templates, ["host"], "left").mapInArrow(
        _extract, from_arrow_schema(_EXTRACT_SCHEMA)
    )


def infer_templates(
    pages: DataFrame, *, min_pages: int = 4, min_share: float = 0.3
) -> Measured:
    """Return the valid equivalence classes as ``(host, classes)``, omitting hosts that have none.

    Only frequent tokens are included, so a host's row is at most a few times the size of one of its pages.
    """
    host_pages = pages.select(_host(), "html").where(F.col("host") != "")
    outlines = host_pages.mapInArrow(
        _outline_pages, from_arrow_schema(_OUTLINE_SCHEMA)
    ).withColumn("page", F.xxhash64("sequence"))
    outlines = materialise(outlines.dropDuplicates(["host", "page"])).frame
    classes = materialise(_equivalence_classes(outlines, min_pages, min_share))

    with_classes = skew_aware_join(
        outlines.select("host", "sequence"), _group_by_host(classes), ["host"]
    )
    partial_counts = with_classes.mapInArrow(
        _count_mismatches, "class_id bigint, n bigint"
    )
    mismatch_counts = partial_counts.groupBy("class_id").agg(F.sum("n").alias("n"))
    scored = classes.frame.join(mismatch_counts, "class_id", "left").fillna({"n": 0})
    return _group_by_host(
        materialise(
            scored.where(F.col("n") <= _MAX_MISMATCH_RATE * F.col("n_pages")).drop("n")
        )
    )


def _host() -> Column:
    hostname = F.regexp_extract(
        "url", r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1
    )
    return F.coalesce(F.lower(hostname), F.lit("")).alias("host")


def _outline_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each page to its token sequence and the count and text size of each distinct token."""
    for batch in batches:
        for rows in text_slices(batch["html"], _BATCH_BYTES):
            sequences, token_stats = [], []
            for page in map(Page, batch["html"][rows].to_pylist()):
                sizes, text_tokens = text_sizes(page, candidate_blocks(page)), {
                    block.token for block in page.blocks
                }
                counts = Counter(page.tokens).items()
                sequences.append(page.tokens)
                token_stats.append(
                    [
                        (token, n, sizes.get(token, 0), token not in text_tokens)
                        for token, n in counts
                    ]
                )
            yield pa.record_batch(
                [batch["host"][rows], sequences, token_stats], _OUTLINE_SCHEMA
            )


def _equivalence_classes(
    outlines: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Return each host's equivalence classes, with ``tokens`` sorted by mean rank of first occurrence."""
    occurrences = outlines.select(
        "host", "page", F.posexplode("tokens").alias("rank", "on_page")
    )
    projections = [
        F.pmod(F.xxhash64("page", F.lit(seed)), F.lit(_PAGE_HASH_RANGE))
        for seed in range(2)
    ]
    token_stats = occurrences.groupBy(
        "host", F.col("on_page.token").alias("token")
    ).agg(
        F.count("*").alias("n_pages"),
        (F.max("on_page.n") > 1).alias("repeats"),
        F.xxhash64(
            "host",
            *(F.sum(F.col("on_page.n") * projection) for projection in projections),
        ).alias("class_id"),
        F.sum("rank").alias("rank"),
        F.avg("on_page.size").alias("size"),
        F.max("on_page.is_markup").alias("is_markup"),
    )
    host_counts = materialise(
        outlines.groupBy("host").count().where(F.col("count") >= min_pages)
    )
    frequent_tokens = skew_aware_join(
        token_stats.where(F.col("n_pages") >= min_pages), host_counts, ["host"]
    )
    classes = frequent_tokens.where(
        F.col("n_pages") >= min_share * F.col("count")
    ).groupBy("host", *_CLASS_COLUMNS)
    members = F.sort_array(F.collect_list(F.struct("rank", "token", "size")))
    # Require markup: a text-only class is an article duplicated across pages, not part of the template.
    with_markup = classes.agg(
        members.alias("members"), F.max("is_markup").alias("has_markup")
    ).where("has_markup")
    return with_markup.withColumns(
        {"tokens": F.col("members.token"), "sizes": F.col("members.size")}
    ).drop("members")


def _group_by_host(classes: Measured) -> Measured:
    class_list = F.collect_list(F.struct(*_CLASS_COLUMNS, "tokens", "sizes"))
    return classes.narrowed(
        classes.frame.groupBy("host").agg(class_list.alias("classes"))
    )


def _iter_templates(batch: pa.RecordBatch) -> Iterator[Template]:
    """Yield the template for each row, cached by host."""
    cache = {}
    for host, classes in zip(batch["host"].to_pylist(), batch["classes"]):
        if host not in cache:
            cache[host] = Template(classes.as_py())
        yield cache[host]


def _count_mismatches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter()
        for template, sequence in zip(
            _iter_templates(batch), batch["sequence"].to_numpy(zero_copy_only=False)
        ):
            counts.update(template.nest(sequence.tolist())[1])
        yield pa.record_batch(
            {
                "class_id": pa.array(counts, pa.int64()),
                "n": pa.array(counts.values(), pa.int64()),
            }
        )


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        templates = list(_iter_templates(batch))
        for rows in text_slices(batch["html"], _BATCH_BYTES):
            texts, other_slots = [], []
            for html, template in zip(batch["html"][rows].to_pylist(), templates[rows]):
                article, others = split_page(Page(html), template)
                texts.append(" ".join(block.text for block in article))
                other_slots.append(
                    [
                        (slot and f"{slot.class_id:x}/{slot.gap}", block.text)
                        for slot, block in others
                    ]
                )
            yield pa.record_batch(
                [batch["page_id"][rows], batch["url"][rows], texts, other_slots],
                _EXTRACT_SCHEMA,
            )
