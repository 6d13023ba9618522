"""Synthetic texts and vectors for testing the corpus operators."""

import random

import numpy as np

from controlscope.sources.tables import create_local_df

DOCUMENTS = "doc_id long, text string, lang string, source string"
EMBEDDINGS = "vec_id long, embedding array<double>, label int"

# Syllables for three synthetic languages.
SYLLABLES = {
    "en": "th er on an ing ble wh ed ou".split(),
    "de": "sch ein ung keit ach pf ver tz ö".split(),
    "fr": "eau oi ment que ier é aux ç elle".split(),
}

UNUSABLE_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]


def generate_text(seed, num_words, lang="en"):
    """Generate one line of ``num_words`` synthetic words, deterministic for a given seed."""
    rng = random.Random(f"{seed} {lang}")
    words = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join("".join(word) + rng.choice([*[""] * 8, ",", "."]) for word in words)


def documents(spark, rows):
    """Create a 3-partition DataFrame of (doc_id, text, lang, source), null-padding short rows."""
    padded = [(*row, None, None)[:4] for row in rows]
    return create_local_df(spark, padded, DOCUMENTS).repartition(3)


def embeddings(spark, vectors, labels=None):
    """Create an embeddings DataFrame with IDs starting at 0. Labels default to 0."""
    lists = [
        vector.tolist() if isinstance(vector, np.ndarray) else vector
        for vector in vectors
    ]
    rows = zip(range(len(lists)), lists, labels or [0] * len(lists))
    return create_local_df(spark, rows, EMBEDDINGS).repartition(3)


def cosine_matrix(vectors):
    norms = np.linalg.norm(vectors, axis=1)
    return vectors @ vectors.T / np.outer(norms, norms)


def reference_components(nodes, edges):
    """Map each node to the smallest node in its component by propagating labels to convergence."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if labels[a] != labels[b]:
                labels[a] = labels[b] = min(labels[a], labels[b])
                changed = True
    return labels


def assert_native(spark, monkeypatch, build_df):
    """Assert that the result and all intermediate writes use no Python operators or cross joins."""
    df_class, plans = type(spark.range(0)), []
    original_write = df_class.write.fget

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df)

    with monkeypatch.context() as patch:
        patch.setattr(df_class, "write", property(capture_plan))
        build_df().write.format("noop").mode("append").save()
    forbidden_ops = (
        "Python",
        "Pandas",
        "Arrow",
        "ExistingRDD",
        "Cartesian",
        "NestedLoop",
    )
    assert not [op for plan in plans for op in forbidden_ops if op in plan]
