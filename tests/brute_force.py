"""Single-node reference implementations of the jobs that cannot be expressed in SQL."""

import csv
import io
import json
import re
from typing import NamedTuple

import numpy as np

from tests.support import read_raw_rows

EOF_MARKER = "end of the file under test"


class ParsedFile(NamedTuple):
    file_name: str
    feed: str
    file_format: str
    landed_at: object
    records: list[dict]
    rejected: int


def read_csv(body: str) -> tuple[list[dict], int]:
    csv.field_size_limit(2**30)
    lines = io.StringIO(
        re.sub(r"\r(?!\n)", "\0", body) + "\n" + EOF_MARKER, newline="\n"
    )
    rows = [
        [field.replace("\0", "\r") for field in row] for row in csv.reader(lines) if row
    ]
    # After an unclosed quote, the EOF marker is parsed as part of the quoted field.
    has_unclosed_quote = rows.pop() != [EOF_MARKER]
    if not rows:
        return [], 0
    header, *data_rows = rows
    valid_rows = [row for row in data_rows if len(row) == len(header)]
    records = [
        {name: text or None for name, text in zip(header, row)} for row in valid_rows
    ]
    return records, len(data_rows) - len(valid_rows) + has_unclosed_quote


def read_json(text: str, expected_type: type):
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, expected_type) else None


def read_jsonl(body: str) -> tuple[list[dict], int]:
    values = [read_json(line, dict) for line in re.split(r"\r?\n", body) if line]
    return [value for value in values if value is not None], values.count(None)


def parse_feed_files(data_dir: str) -> list[ParsedFile]:
    readers = {"csv": read_csv, "jsonl": read_jsonl}
    return [
        ParsedFile(
            *list(file.values())[:4], *readers[file["file_format"]](file["body"])
        )
        for file in read_raw_rows(data_dir, "feed_files")
        if file["file_format"] in readers
    ]


def lower_keys(record: dict) -> dict:
    return {name.lower(): value for name, value in record.items()}


def infer_type(value, file_format: str = "jsonl") -> str:
    if file_format == "csv" and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value):
        value = float(value) if "." in value else int(value)
    if type(value) is int:
        return "bigint" if -(2**63) <= value < 2**63 else "double"
    type_names = {
        float: "double",
        bool: "boolean",
        list: "array",
        dict: "object",
        str: "string",
    }
    return type_names.get(type(value), "null")


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points[:, None] - np.asarray(other_points)[None], axis=2)


def assign_clusters(points: np.ndarray, centroids) -> np.ndarray:
    return pairwise_distances(points, centroids).argmin(axis=1)


def inertia(points: np.ndarray, centroids) -> float:
    return float(np.square(pairwise_distances(points, centroids).min(axis=1)).sum())


def fit_lloyd_kmeans(points: np.ndarray, centroids) -> tuple[np.ndarray, int]:
    centroids = np.array(centroids, float)
    for iteration in range(1, 301):
        labels = assign_clusters(points, centroids)
        prev_centroids = centroids.copy()
        for cluster in set(labels):
            centroids[cluster] = points[labels == cluster].mean(axis=0)
        if np.square(centroids - prev_centroids).sum() <= 1e-4:
            break
    return centroids, iteration


def best_inertia(points: np.ndarray, k: int) -> float:
    """Return the lowest inertia across ten independent k-means++ fits."""

    def fit_and_score(rng: np.random.Generator) -> float:
        centroids = [rng.choice(points)]
        while len(centroids) < k:
            weights = np.square(pairwise_distances(points, centroids).min(axis=1))
            centroids.append(rng.choice(points, p=weights / weights.sum()))
        return inertia(points, fit_lloyd_kmeans(points, centroids)[0])

    return min(fit_and_score(np.random.default_rng(seed)) for seed in range(10))


def silhouette(points: np.ndarray, labels: np.ndarray, power: int = 1) -> float:
    def score_point(point: np.ndarray, label: int) -> float:
        distances = np.linalg.norm(points - point, axis=1) ** power
        num_same_cluster = (labels == label).sum() - 1
        if not num_same_cluster:
            return 0.0
        a = distances[labels == label].sum() / num_same_cluster
        b = min(
            distances[labels == other].mean() for other in clusters if other != label
        )
        return (b - a) / max(a, b)

    clusters = set(labels)
    return float(np.mean(list(map(score_point, points, labels))))


def davies_bouldin(points: np.ndarray, labels: np.ndarray) -> float:
    means = {cluster: points[labels == cluster].mean(axis=0) for cluster in set(labels)}
    radii = {
        c: pairwise_distances(points[labels == c], [mean]).mean()
        for c, mean in means.items()
    }
    max_ratios = [
        max(
            (radii[i] + radii[j]) / np.linalg.norm(means[i] - means[j])
            for j in means
            if j != i
        )
        for i in means
    ]
    return float(np.mean(max_ratios))
