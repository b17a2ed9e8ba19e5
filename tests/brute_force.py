"""Brute-force reference implementations for the tests. They share no code with the library."""

import datetime
import itertools
import math
import re
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd

NULL_TOKENS = {
    "",
    "#N/A N/A",
    *"NA N/A n/a <NA> #NA #N/A NULL null None NaN nan -NaN -nan".split(),
}
NULL_TOKENS |= {"1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"}


def detect_encoding(content: bytes) -> str | None:
    candidates = ["ascii", "utf-8", "euc-jp", "cp932"]
    if content.startswith(b"\xef\xbb\xbf"):
        candidates = ["utf-8-sig"]
    elif content.startswith((b"\xff\xfe", b"\xfe\xff")):
        candidates = ["utf-16"]
    for encoding in candidates:
        try:
            content.decode(encoding)
            return encoding
        except UnicodeDecodeError:
            pass
    return None


def split_records(text: str) -> list[list[str]] | None:
    """Parse CSV text into records one character at a time. Return None if the quoting is malformed."""
    records = []
    record = []
    field = ""
    state = "start"
    for character in text + "\n":
        if state == "quoted":
            state, field = (
                ("closed", field) if character == '"' else (state, field + character)
            )
        elif character == '"' and state != "plain":
            state, field = "quoted", field + '"' * (state == "closed")
        elif character == ",":
            record = [*record, field]
            field = ""
            state = "start"
        elif character in "\r\n":
            if record or state != "start":
                records.append([*record, field])
            record, field, state = [], "", "start"
        elif state == "closed":
            return None
        else:
            state, field = "plain", field + character
    return None if state == "quoted" else records


@dataclass
class CsvFile:
    status: str
    header: list[str] | None = None
    records: list[dict] | None = None


def read_csv_file(content: bytes) -> CsvFile:
    if (encoding := detect_encoding(content)) is None:
        return CsvFile("undecodable")
    lines = split_records(content.decode(encoding))
    if lines == []:
        return CsvFile("empty")
    if lines is None or max(map(len, lines)) > len(lines[0]):
        return CsvFile("malformed")
    header = []
    for position, name in enumerate(lines[0]):
        name = name or f"Unnamed: {position}"
        header.append(
            next(
                n
                for k in itertools.count()
                if (n := f"{name}.{k}" if k else name) not in header
            )
        )
    return CsvFile(
        "ok",
        header,
        [
            {n: c for n, c in zip(header, line) if c not in NULL_TOKENS}
            for line in lines[1:]
        ],
    )


def cast_cell(cell: str | None, cell_type: str):
    if cell is None or cell_type == "string":
        return cell
    if cell_type == "boolean":
        return {"true": True, "false": False}.get(cell.lower())
    if cell_type not in ("integer", "float"):
        return date_of(cell, cell_type)
    if set(cell.strip(" ")) - set("0123456789+-.eE"):
        return None
    try:
        return float(cell) if cell_type == "float" else int(np.int64(int(cell)))
    except (ValueError, OverflowError):
        return None


def infer_type(cells: list[str]) -> str:
    matches = (
        t
        for t in ("integer", "float", "boolean", "string")
        if all(cast_cell(c, t) is not None for c in cells)
    )
    return next(matches) if cells else "float"


def date_of(text, fmt: str) -> datetime.datetime | None:
    if (
        not isinstance(text, str)
        or re.sub("[0-9]+", "#", text) != re.sub("[A-Za-z]", "#", fmt)
        or "#" in text
    ):
        return None
    year, *rest = re.findall("[0-9]+", text)
    if len(year) != 4 or not 1678 <= int(year) <= 2261 or max(map(len, rest)) > 2:
        return None
    try:
        return datetime.datetime(int(year), *map(int, rest))
    except ValueError:
        return None


class Preparation:
    """Feature encoding, imputation and selection for a pandas DataFrame whose rows are already ordered."""

    def __init__(
        self,
        pdf: pd.DataFrame,
        find_dates=True,
        variance_limit=0.01,
        correlation_limit=0.95,
    ):
        self.excluded = [
            (name, "sparse") for name in pdf if pdf[name].isna().mean() > 0.5
        ]
        self.encoders, self.dates = {}, {}
        for name, column in pdf.drop(
            columns=[name for name, _ in self.excluded]
        ).items():
            values = column.dropna()
            date_formats = [
                f"Y{sep}M{sep}D{time}"
                for sep in "-/"
                for time in ("", " h:m", " h:m:s")
            ] * find_dates
            matching_formats = [
                fmt
                for fmt in date_formats
                if all(date_of(value, fmt) for value in values.iloc[:100])
            ]
            if pd.api.types.is_datetime64_dtype(column) or matching_formats:
                self.dates[name] = matching_formats[0] if matching_formats else None
            elif not isinstance(values.iloc[0], str):
                self.encoders[name] = lambda c: c.map(float, na_action="ignore")
            elif values.nunique() <= len(pdf) / 2:
                codes = {
                    value: code
                    for code, value in enumerate(sorted(set(column.fillna("nan"))))
                }
                self.encoders[name] = lambda c, codes=codes: c.fillna("nan").map(codes)
            else:
                frequencies = values.value_counts() / len(values)
                self.encoders[name] = lambda c, frequencies=frequencies: c.map(
                    frequencies
                ).fillna(0)

        encoded = self._encode(pdf)
        self.medians = encoded.median()
        imputed = encoded.fillna(self.medians)
        varying_cols = [
            name for name in imputed if imputed[name].var() >= variance_limit
        ]
        corr = imputed[varying_cols].corr().abs()
        self.names = [
            name
            for i, name in enumerate(varying_cols)
            if not (corr[name].iloc[:i] > correlation_limit).any()
        ]
        self.excluded += [
            (name, "low_variance") for name in imputed if name not in varying_cols
        ]
        self.excluded += [
            (name, "correlated") for name in varying_cols if name not in self.names
        ]
        self.features = imputed[self.names]

    def transform(self, pdf: pd.DataFrame) -> pd.DataFrame:
        return self._encode(pdf.reindex(columns=[*self.encoders, *self.dates])).fillna(
            self.medians
        )[self.names]

    def standardized(self, features: pd.DataFrame) -> pd.DataFrame:
        return (features - self.features.mean()) / self.features.std(ddof=0)

    def coordinates(self, features: pd.DataFrame) -> np.ndarray:
        return self.standardized(features).to_numpy() @ axes_of(self.features)[0].T

    def _encode(self, pdf: pd.DataFrame) -> pd.DataFrame:
        columns = {name: encode(pdf[name]) for name, encode in self.encoders.items()}
        for name, fmt in self.dates.items():
            timestamps = (
                pd.to_datetime(pdf[name].map(lambda text: date_of(text, fmt)))
                if fmt
                else pdf[name]
            )
            columns |= {
                f"{name}_{part}": getattr(timestamps.dt, part)
                for part in ("year", "month", "day", "hour", "dayofweek")
            }
        return pd.DataFrame(columns).astype(float)


def axes_of(features: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Compute the first two principal axes and their explained variance ratios using SVD."""
    _, singular_values, axes = np.linalg.svd(
        (features - features.mean()) / features.std(), full_matrices=False
    )
    oriented_axes = [
        axis * np.sign(axis[np.argmax(np.round(np.abs(axis), 10))]) for axis in axes[:2]
    ]
    return (
        np.array(oriented_axes),
        singular_values[:2] ** 2 / (singular_values**2).sum(),
    )


def average_path_length(size: int) -> float:
    return (
        size - 1.0
        if size <= 2
        else 2 * (math.log(size - 1) + 0.5772156649015329) - 2 * (size - 1) / size
    )


def compute_cutoff(scores, contamination: str = "0.05") -> float:
    sorted_scores = sorted(scores)
    position = (1 - Fraction(contamination)) * (len(scores) - 1)
    lower = sorted_scores[math.floor(position)]
    upper = sorted_scores[math.ceil(position)]
    return lower + (upper - lower) * float(position % 1)


class Forest:
    """An isolation forest in which each tree maps node numbers to (feature, threshold, size)."""

    def __init__(self, trees: list[dict]):
        self.trees = trees

    @classmethod
    def from_nodes(cls, nodes: pd.DataFrame) -> "Forest":
        groups = nodes.assign(
            feature=nodes["feature"].where(nodes["threshold"].notna(), None)
        ).groupby("tree_id")
        return cls(
            [
                {
                    n.node_no: (n.feature, n.threshold, n.n_samples)
                    for n in tree.itertuples()
                }
                for _, tree in groups
            ]
        )

    @classmethod
    def grow(
        cls, features: pd.DataFrame, n_trees: int, feature_fraction: float = 1.0
    ) -> "Forest":
        rng = np.random.default_rng(1)
        matrix = features.to_numpy()
        sample_size = min(256, len(features))

        def build_tree(node_no: int, rows: np.ndarray, names: list[str]) -> dict:
            if (
                len(rows) == 1
                or node_no.bit_length() > math.ceil(math.log2(sample_size))
                or (rows == rows[0]).all()
            ):
                return {node_no: (None, None, len(rows))}
            low, high = rows.min(0), rows.max(0)
            split_index = rng.choice(np.flatnonzero(low < high))
            left = rows[:, split_index] <= (
                threshold := rng.uniform(low[split_index], high[split_index])
            )
            descendants = build_tree(2 * node_no, rows[left], names) | build_tree(
                2 * node_no + 1, rows[~left], names
            )
            return {node_no: (names[split_index], threshold, len(rows))} | descendants

        trees = []
        for _ in range(n_trees):
            col_indices = rng.choice(
                matrix.shape[1],
                max(1, int(feature_fraction * matrix.shape[1])),
                replace=False,
            )
            sample = matrix[rng.choice(len(matrix), sample_size, replace=False)][
                :, col_indices
            ]
            trees.append(build_tree(1, sample, list(features.columns[col_indices])))
        return cls(trees)

    def path_lengths(self, features: pd.DataFrame) -> np.ndarray:
        columns = {name: column.to_numpy() for name, column in features.items()}
        total = np.zeros(len(features))
        for tree in self.trees:
            stack = [(1, np.arange(len(features)))]
            while stack:
                node_no, row_indices = stack.pop()
                feature, threshold, size = tree[node_no]
                if feature is None:
                    total[row_indices] += (
                        node_no.bit_length() - 1 + average_path_length(size)
                    )
                else:
                    left = columns[feature][row_indices] <= threshold
                    stack += [
                        (2 * node_no, row_indices[left]),
                        (2 * node_no + 1, row_indices[~left]),
                    ]
        return total / len(self.trees)

    def scores(self, features: pd.DataFrame) -> np.ndarray:
        return 2 ** (
            -self.path_lengths(features) / average_path_length(self.trees[0][1][2])
        )

    def expected_length(self, known_features: dict) -> float:
        """Return the expected path length of a row given only a subset of its features."""

        def traverse(tree: dict, node_no: int) -> float:
            feature, threshold, size = tree[node_no]
            if feature is None:
                return node_no.bit_length() - 1 + average_path_length(size)
            if feature in known_features:
                return traverse(
                    tree, 2 * node_no + int(known_features[feature] > threshold)
                )
            return sum(
                traverse(tree, child) * tree[child][2] / size
                for child in (2 * node_no, 2 * node_no + 1)
            )

        return sum(traverse(tree, 1) for tree in self.trees) / len(self.trees)

    def shapley_by_definition(self, row: dict) -> list[float]:
        """Compute exact Shapley values by enumerating all feature subsets. Only feasible for a few features."""
        subsets = [
            frozenset(s)
            for size in range(len(row) + 1)
            for s in itertools.combinations(row, size)
        ]
        expected_lengths = {
            subset: self.expected_length({name: row[name] for name in subset})
            for subset in subsets
        }
        return [
            sum(
                (expected_lengths[s | {name}] - expected_lengths[s])
                / len(row)
                / math.comb(len(row) - 1, len(s))
                for s in subsets
                if name not in s
            )
            for name in row
        ]

    def shapley(self, features: pd.DataFrame) -> pd.DataFrame:
        """Compute exact Shapley values leaf by leaf, aggregating the subsets of each path's features by size."""
        columns = {name: column.to_numpy() for name, column in features.items()}
        shap_values = {name: np.zeros(len(features)) for name in features}
        for tree in self.trees:
            stack = [(1, {})]
            while stack:
                node_no, path = stack.pop()
                feature, threshold, size = tree[node_no]
                if feature is None:
                    _add_leaf_contributions(
                        shap_values,
                        path,
                        (node_no.bit_length() - 1 + average_path_length(size))
                        / len(self.trees),
                    )
                    continue
                fraction, on_path = path.get(feature, (1.0, True))
                for child in (2 * node_no, 2 * node_no + 1):
                    branch_mask = (columns[feature] > threshold) == child % 2
                    stack.append(
                        (
                            child,
                            path
                            | {
                                feature: (
                                    fraction * tree[child][2] / size,
                                    on_path & branch_mask,
                                )
                            },
                        )
                    )
        return pd.DataFrame(shap_values, index=features.index)


def _add_leaf_contributions(shap_values: dict, path: dict, leaf_value: float) -> None:
    if not path:
        return
    k = len(path)
    fractions = np.array([fraction for fraction, _ in path.values()])
    patterns, inverse = np.unique(
        sum(on_path << j for j, (_, on_path) in enumerate(path.values())),
        return_inverse=True,
    )
    on_path = patterns >> np.arange(k)[:, None] & 1
    sums_by_size = np.zeros((k, k, len(patterns)))
    sums_by_size[:, 0] = 1
    for j in range(k):
        next_sums = sums_by_size * fractions[j]
        next_sums[:, 1:] += sums_by_size[:, :-1] * on_path[j]
        next_sums[j] = sums_by_size[j]
        sums_by_size = next_sums
    weights = np.array([1 / k / math.comb(k - 1, size) for size in range(k)])
    contributions = (
        leaf_value
        * (on_path - fractions[:, None])
        * np.einsum("s,isc->ic", weights, sums_by_size)
    )
    for name, contribution in zip(path, contributions):
        shap_values[name] += contribution[inverse]


def repair(
    forest: Forest,
    row: pd.Series,
    shap: pd.Series,
    set_points: pd.Series,
    cutoff: float,
) -> tuple:
    """Return the features to reset, the resulting score and whether that score is at or below the cutoff."""
    candidates = list(
        shap[(shap.round(10) < 0) & (row != set_points)]
        .round(10)
        .sort_values(kind="stable")
        .index
    )
    counterfactuals = [
        row.mask(row.index.isin(candidates[:n]), set_points)
        for n in range(len(candidates) + 1)
    ]
    scores = forest.scores(pd.DataFrame(counterfactuals))
    n_resets = next(
        (n for n, score in enumerate(scores) if score <= cutoff), len(candidates)
    )
    return (
        candidates[:n_resets],
        float(scores[n_resets]),
        bool(scores[n_resets] <= cutoff),
    )


def within_cluster_sse(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == label] - points[labels == label].mean(0)) ** 2).sum()
        for label in set(labels)
    )


def min_within_cluster_sse(
    points: np.ndarray, n_clusters: int, n_init: int = 300
) -> float:
    """Return the lowest within-cluster SSE, by exhaustive search for up to 8 points or k-means restarts otherwise."""
    if len(points) <= 8:
        assignments = itertools.product(range(n_clusters), repeat=len(points) - 1)
        return min(
            within_cluster_sse(points, np.array([0, *labels])) for labels in assignments
        )
    rng, costs = np.random.default_rng(1), []
    for _ in range(n_init):
        centroids = rng.choice(points, n_clusters, replace=False)
        for _ in range(20):
            labels = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
            centroids = np.array(
                [points[labels == label].mean(0) for label in set(labels)]
            )
        costs.append(within_cluster_sse(points, labels))
    return min(costs)
