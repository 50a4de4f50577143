"""A small test corpus with expected results that can be verified by hand.

The training set and the first test document are Example 13.1 of Manning, Raghavan and Schütze, *Introduction to
Information Retrieval*.
"""

import math

TRAIN = {
    "china/d1": "Chinese Beijing Chinese",
    "china/d2": "Chinese Chinese Shanghai",
    "china/d3": "Chinese Macao",
    "japan/d4": "Tokyo Japan Chinese",
}
TEST = {
    "china/t1": "Chinese Chinese Chinese Tokyo Japan",
    "china/t2": "Chinese Beijing",
    "china/t3": "Shanghai Macao Chinese",
    "japan/t4": "Tokyo Japan",
    "japan/t5": "Osaka Kyoto",
}
JOINT_PROBABILITIES = {
    "china/t1": {"china": 1 / 1536, "japan": 1 / 972},
    "china/t2": {"china": 1 / 16, "japan": 1 / 72},
    "china/t3": {"china": 1 / 96, "japan": 1 / 432},
    "japan/t4": {"china": 1 / 192, "japan": 1 / 36},
    "japan/t5": {"china": 1 / 192, "japan": 1 / 144},
}
PREDICTIONS = [
    (*path.split("/"), max(joint, key=joint.get), math.log(max(joint.values())))
    for path, joint in JOINT_PROBABILITIES.items()
]
REPORT = [
    (scope, label, metric, value)
    for scope, label, values in [
        ("class", "china", (1.0, 2 / 3, 4 / 5)),
        ("class", "japan", (2 / 3, 1.0, 4 / 5)),
        ("macro", None, (5 / 6, 5 / 6, 4 / 5)),
        ("micro", None, (4 / 5, 4 / 5, 4 / 5)),
    ]
    for metric, value in zip(("precision", "recall", "f1"), values)
]
DOC_COUNT_LINES = ["china\t3", "japan\t1"]
TERM_COUNT_LINES = [
    "china\tBeijing\t1",
    "china\tChinese\t5",
    "china\tMacao\t1",
    "china\tShanghai\t1",
    "japan\tChinese\t1",
    "japan\tJapan\t1",
    "japan\tTokyo\t1",
]


def as_files(texts: dict[str, str]) -> dict[str, str]:
    """Map each document path to its file contents, with one term per line."""
    return {path: text.replace(" ", "\n") + "\n" for path, text in texts.items()}


def as_rows(texts: dict[str, str]) -> list[tuple[int, str, str]]:
    """Convert the documents to ``(doc_id, label, text)`` rows."""
    return [
        (doc_id, path.split("/")[0], text)
        for doc_id, (path, text) in enumerate(texts.items())
    ]
