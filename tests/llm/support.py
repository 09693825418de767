"""Small test corpora. All text is synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import make_df

DOCS_SCHEMA = "doc_id long, text string"
SYLLABLES = "ka lo mi ne su ta ri vo el an or ü é ch".split()
# Made-up insults used as placeholders for toxic words.
TOXIC_WORDS = "grumblefish snarkweed blightbag mudgoblin".split()

_draw = random.Random(0)
WORDS = list(
    dict.fromkeys(
        "".join(_draw.choices(SYLLABLES, k=1 + n.bit_length() // 3))
        for n in range(4000)
    )
)
_WEIGHTS = [1 / (rank + 3) for rank in range(len(WORDS))]


def words(seed, count):
    return random.Random(seed).choices(WORDS, _WEIGHTS, k=count)


def prose(seed, count=120):
    tokens = words(seed, count)
    return " ".join(
        f"{' '.join(tokens[i : i + 9]).capitalize()}." for i in range(0, count, 9)
    )


def insulting(seed, count=120):
    rng = random.Random(seed)
    tokens = prose(seed, count).split()
    for _ in range(max(2, count // 30)):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(TOXIC_WORDS))
    return " ".join(tokens)


def junk(seed, count=120):
    """Generate low-quality text: a navigation menu, all-caps text or a repeated phrase."""
    tokens = words(seed, count)
    variants = (
        " | ".join(tokens),
        "!! ".join(tokens).upper(),
        " ".join(tokens[:3] * (count // 3)),
    )
    return variants[seed % 3]


def split_on_whitespace(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


# Nulls, blanks, unusual whitespace, long texts, duplicate rows and duplicate IDs.
EDGE_CASE_DOCS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "word"),
    (9005, "ÉCOLE no\xa0break wide\x1cfile\x85next 漢字 🌙 \x00 İß"),
    (9006, prose(9006, 70_000)),
    (9007, "x" * 3000),
    (9008, prose(9008)),
    (9008, prose(9008)),
    (9008, prose(9009)),
    (None, prose(9010)),
    (None, None),
    (-5, "<|endoftext|> ... !!!"),
]


def documents(spark, rows, num_partitions=3):
    return make_df(spark, DOCS_SCHEMA, rows).repartition(num_partitions)


def write_corpus(data_dir, **tables):
    """Write the Arrow tables to `data_dir` as Parquet files and return its path."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, f"{data_dir}/{name}.parquet")
    return str(data_dir)


def make_labelled_corpus(num_docs=360):
    """Build documents and their labels. About a fifth are toxic and a seventh are low quality."""
    toxic = [int(n % 5 == 0) for n in range(num_docs)]
    quality = [int(n % 7 != 0 or toxic[n]) for n in range(num_docs)]
    texts = [
        (insulting if toxic[n] else prose if quality[n] else junk)(n)
        for n in range(num_docs)
    ]
    ids = list(range(num_docs))
    return {
        "documents": pa.table(
            {"doc_id": ids, "text": texts, "source": ["web"] * num_docs}
        ),
        "labels": pa.table({"doc_id": ids, "quality": quality, "toxic": toxic}),
    }


def reference_component_ids(ids, edges):
    """For each index, return the smallest non-null ID in its connected component."""
    groups = [{index} for index in range(len(ids))]
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups[a] |= groups[b]
            for member in groups[b]:
                groups[member] = groups[a]
    return [
        min((ids[m] for m in group if ids[m] is not None), default=None)
        for group in groups
    ]
