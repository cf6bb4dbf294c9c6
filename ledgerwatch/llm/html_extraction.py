"""Extract the main text of web pages using a conditional random field (CRF) over leaf blocks.

A labelled page is a row with ``html`` and ``main_text`` (one line per block). Hand-labelled pages
work best. Otherwise, weak labels can be derived from article markup, with synthetic pages covering
sites that lack it.
"""

from difflib import SequenceMatcher

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from ledgerwatch.llm.columns import make_batched_udf, to_valid_utf8
from ledgerwatch.llm.crf import LinearChainCrf, fit_crf
from ledgerwatch.llm.html_features import IN_ARTICLE, Page
from ledgerwatch.llm.html_layouts import compose_page
from ledgerwatch.storage.scratch import materialize


def extract_main_text(
    pages: DataFrame,
    model: LinearChainCrf,
    *,
    html_col: str = "html",
    text_col: str = "text",
) -> DataFrame:
    """Add ``text_col`` with the blocks labelled as main text, one per line in document order.

    Any existing ``text_col`` is overwritten. Pages that are null, empty or have no main text yield
    an empty string. Long or malformed pages are parsed in full, and a block is excluded when two
    labellings tie. Rows are processed independently without a shuffle, so duplicate rows get the
    same result and empty input produces empty output.
    """

    def extract_text(html: str) -> str:
        page = Page(html)
        labels = model.decode(page.features())
        return "\n".join(
            block.text for block, is_main in zip(page.blocks, labels) if is_main
        )

    return pages.withColumn(
        text_col, make_batched_udf(extract_text, "string")(to_valid_utf8(html_col))
    )


def train_extractor(
    labelled_pages: DataFrame, *, max_pages: int = 2_000, max_blocks: int = 150
) -> LinearChainCrf:
    """Fit the CRF to labelled pages.

    Pages are parsed on the executors. To bound memory, training uses a hash sample of at most
    ``max_pages`` pages and skips those with more than ``max_blocks`` blocks. Rows with a null label
    are dropped.
    """

    def build_example(html: str, main_text: str) -> tuple[list[list[str]], list[bool]]:
        page = Page(html)
        if len(page.blocks) > max_blocks:
            return [], []
        return page.features(), align_block_labels(page, main_text)

    pages = materialize(labelled_pages.select("html", "main_text").dropna())
    parse_udf = make_batched_udf(
        build_example, "features array<array<string>>, labels array<boolean>"
    )
    examples = (
        hash_sample(pages, max_pages)
        .withColumn(
            "page", parse_udf(to_valid_utf8("html"), to_valid_utf8("main_text"))
        )
        .select(xxhash64("html").alias("draw"), "page.*")
        .toArrow()
        .sort_by("draw")
    )
    return fit_crf(
        list(zip(examples["features"].to_pylist(), examples["labels"].to_pylist()))
    )


def align_block_labels(page: Page, main_text: str) -> list[bool]:
    """Label blocks by sequence alignment with the lines of ``main_text``.

    Alignment avoids mislabelling boilerplate, such as an advert, that repeats a main text line.
    """
    texts = [block.text for block in page.blocks]
    matches = SequenceMatcher(
        None, texts, main_text.split("\n"), False
    ).get_matching_blocks()
    matched_indices = {
        index for start, _, size in matches for index in range(start, start + size)
    }
    return [index in matched_indices for index in range(len(texts))]


def label_by_markup(
    pages: DataFrame, max_pages: int = 300, html_col: str = "html"
) -> DataFrame:
    """Label a hash sample of pages with their ``<article>`` text, excluding boilerplate sections.

    A page without such markup gets a null label.
    """

    def extract_article_text(html: str) -> str | None:
        page = Page(html)
        pairs = zip(page.blocks, page.ancestry)
        lines = [
            block.text
            for block, ancestry in pairs
            if ancestry.level == IN_ARTICLE and not ancestry.parts
        ]
        return "\n".join(lines) or None

    sample = hash_sample(pages.select(to_valid_utf8(html_col).alias("html")), max_pages)
    return sample.withColumn(
        "main_text", make_batched_udf(extract_article_text, "string")("html")
    )


def generate_synthetic_pages(
    spark: SparkSession, count: int = 1_000, first_seed: int = 0
) -> DataFrame:
    """Generate labelled pages in common layouts, with and without semantic tags and class names."""
    page = make_batched_udf(compose_page, "html string, main_text string")("id").alias(
        "page"
    )
    return spark.range(first_seed, first_seed + count).select(page).select("page.*")


def hash_sample(pages: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` distinct pages with the lowest hashes.

    Only the hashes are sorted, which minimises the amount of HTML shuffled.
    """
    row_hash = xxhash64(*pages.columns)
    lowest_hashes = (
        pages.select(row_hash.alias("draw")).distinct().orderBy("draw").limit(size)
    )
    return pages.filter(
        row_hash <= lit(lowest_hashes.agg(F.max("draw")).first()[0])
    ).distinct()
