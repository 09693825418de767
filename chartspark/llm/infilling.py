"""Fill-in-the-middle (FIM): reorder texts so that a left-to-right model learns infilling.

The formats follow Bavarian et al. (2022). Only boundary indexing runs in Python. Sampling split
points, looking up their offsets, reordering and restoring are column expressions, so a corpus
stored with its index can be re-split for each epoch within the JVM. No shuffle is needed, and
sampling is hash-based, so task retries produce the same splits.
"""

from __future__ import annotations

import re
from array import array
from dataclasses import astuple, dataclass
from functools import reduce
from itertools import chain, permutations, product
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartspark.llm import rank_index
from chartspark.llm.frames import nest_columns, unnest_columns
from chartspark.llm.tasks import map_texts, sanitize_text

# Units that are never split. The matches of each pattern cover any text without gaps.
UNIT_PATTERNS = {
    "line": r"[^\n]*\n|[^\n]+",
    "word": r"\S+\s*|\s+",
    "character": r"(?s).",
}
PLAIN, PSM, SPM = "plain", "psm", "spm"


@dataclass(frozen=True)
class Sentinels:
    """Tokens that start the three segments. Overlapping tokens would make outputs ambiguous."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        is_nested = any(inner in outer for inner, outer in permutations(tokens, 2))
        tails = (token[start:] for token in tokens for start in range(1, len(token)))
        if is_nested or any(
            token.startswith(tail) for tail, token in product(tails, tokens)
        ):
            raise ValueError(f"The sentinels {tokens} can overlap.")


def index_boundaries(
    docs: DataFrame, unit: str = "line", max_error: int = rank_index.MAX_ERROR
) -> DataFrame:
    """Add `boundaries`: a rank index over the code point offsets at which the text's units end."""
    if unit not in UNIT_PATTERNS or not 0 <= max_error <= rank_index.MAX_ERROR:
        raise ValueError(
            f"Use a unit of {list(UNIT_PATTERNS)} and an error up to {rank_index.MAX_ERROR}."
        )
    pattern = re.compile(UNIT_PATTERNS[unit])

    def build_index(text: str) -> tuple:
        offsets = array("i", chain([0], map(re.Match.end, pattern.finditer(text))))
        return rank_index.fit_index(offsets, max_error)

    return docs.withColumn(
        "boundaries", map_texts("text", rank_index.INDEX_TYPE, lambda: build_index)
    )


def fill_in_middle(
    indexed_docs: DataFrame,
    seed: int,
    percent: int = 100,
    spm_percent: int = 50,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Add `n_units`, `form`, `prefix_chars`, `middle_chars` and `output` to indexed documents.

    Two boundaries are sampled uniformly using the hash of `seed` and `doc_id`; if they are equal,
    the middle is empty. `percent` of all texts are reordered, `spm_percent` of those suffix-first
    (`spm`) and the rest prefix-first (`psm`). A text that is null, empty or contains a sentinel
    stays `plain`, with null lengths, and a null text produces empty output. Duplicate rows get the
    same splits, and a row with a null id is hashed by its text instead.
    """
    text = sanitize_text("text")
    hash_key = F.coalesce(F.col("doc_id").cast("string"), text)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), hash_key), 256)
    nested_df = nest_columns(
        indexed_docs, text=text, index=F.col("boundaries"), digest=digest
    )

    text, index = F.col("text"), F.col("index")
    n_units = rank_index.unit_count(index)
    first_hash, second_hash, fim_hash, spm_hash = (
        F.conv(F.substring("digest", start, 8), 16, 10).cast("long")
        for start in (1, 9, 17, 25)
    )
    split_points = first_hash % (n_units + 1), second_hash % (n_units + 1)
    ineligible = reduce(or_, map(text.contains, astuple(sentinels)), text == "")
    form = F.when(ineligible | (fim_hash % 100 >= percent), PLAIN).when(
        spm_hash % 100 < spm_percent, SPM
    )
    offsets_df = nested_df.withColumns(
        {
            "form": form.otherwise(PSM),
            "start": rank_index.offset_at(index, F.least(*split_points)),
            "end": rank_index.offset_at(index, F.greatest(*split_points)),
        }
    )

    form = F.col("form")
    start = F.col("start")
    end = F.col("end")
    prefix = F.lit(sentinels.prefix), F.left(text, start)
    middle = F.lit(sentinels.middle), F.substr(text, start + 1, end - start)
    suffix = F.lit(sentinels.suffix), F.substr(text, end + 1)
    output_cols = {
        "n_units": n_units,
        "form": form,
        "prefix_chars": F.when(form != PLAIN, start),
        "middle_chars": F.when(form != PLAIN, end - start),
        "output": F.when(form == PSM, F.concat(*prefix, *suffix, *middle))
        .when(form == SPM, F.concat(*suffix, *prefix, *middle))
        .otherwise(text),
    }
    return unnest_columns(offsets_df.withColumns(output_cols), *output_cols)


def restore_text(
    output: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the original text from a FIM-formatted `output`."""

    def extract_between(opening: str, closing: str) -> Column:
        return F.substring_index(F.substring_index(output, closing, 1), opening, -1)

    prefix, suffix, middle = astuple(sentinels)
    middle_text = F.substring_index(output, middle, -1)
    return (
        F.when(
            form == PSM,
            F.concat(
                extract_between(prefix, suffix),
                middle_text,
                extract_between(suffix, middle),
            ),
        )
        .when(
            form == SPM,
            F.concat(
                extract_between(prefix, middle),
                middle_text,
                extract_between(suffix, prefix),
            ),
        )
        .otherwise(output)
    )
