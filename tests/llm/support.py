"""Small test corpora. All texts are synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from tokenizers import Tokenizer

from keelworks.llm.corpus import CORPUS_LAYOUTS
from keelworks.llm.tokenizing import resolve_tokenizer_path
from tests.support import create_df

DOCUMENTS_LAYOUT = CORPUS_LAYOUTS["documents"]

# Column names that the operators use themselves, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "count row value name place identity kept score rank tile cutoff copies rate topic n_tokens tokens token_ids "
    "start length offset shard block position component_id n_shingles digest lines category toxic capture a.b`c"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic sentences of random pseudo-words."""
    rng = Random(seed)
    syllables = "ka lo mi ren tas vu del po éq sha".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        + rng.choice([""] * 9 + ["."])
        for _ in range(num_words)
    )


LONG_TEXT = generate_text(0, 150_000)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "Twice the same row", "en", "web"),
    (4, "Twice the same row", "en", "web"),
    (5, "a lesser text", "en", "web"),
    (5, "b greater text", None, "web"),
    (None, "no id", "en", "web"),
    (-6, LONG_TEXT, "fr", None),
]
# Expected text per doc_id for EDGE_CASE_ROWS after null handling and deduplication.
EDGE_CASE_TEXTS = {
    1: "",
    2: "",
    3: " \t\n",
    4: "Twice the same row",
    5: "b greater text",
    -6: LONG_TEXT,
}


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_df(spark, enumerate(texts), DOCUMENTS_LAYOUT)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add map columns with conflicting names. Maps cannot be compared or sorted, so accidental use fails."""
    return df.select(
        "*",
        *[
            create_map(lit(name), lit(1)).alias(name)
            for name in CONFLICTING_COLUMN_NAMES
        ],
    )


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(create_df(spark, EDGE_CASE_ROWS, DOCUMENTS_LAYOUT))


def get_reference_token_ids(
    file_name: str, texts: dict[int, str], end_id: int
) -> dict[int, list[int]]:
    """Encode each full text directly with the tokenizers library and append ``end_id``."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(file_name))
    tokenizer.encode_special_tokens = True
    return {
        key: [*tokenizer.encode(text, add_special_tokens=False).ids, end_id]
        for key, text in texts.items()
    }
