"""Naive reference implementations used as test oracles. They share no code with the library."""

import html
import json
import math
import os
import string
import unicodedata
from collections import Counter
from functools import cached_property
from itertools import groupby

import numpy as np
from tokenizers import Tokenizer

from tests.support import read_rows

CLASSES = ["Ciências", "Eventos", "Informes", "Vagas"]
CLUSTER_CLASSES = {
    "kmeans": ["Vagas", "Ciências", "Eventos", "Informes"],
    "kmeans_pca": ["Informes", "Vagas", "Eventos", "Ciências"],
}


def _parse_tag_at(text, start):
    """Return the lowercased name and end offset of the tag at ``start``, or None if there is no tag."""
    if text[start] != "<" or text[start + 1 : start + 2] not in set(
        string.ascii_letters + "/!?"
    ):
        return None
    quote = None
    for position in range(start + 2, len(text)):
        character = text[position]
        if quote:
            quote = None if character == quote else quote
        elif character in "\"'":
            quote = character
        elif character == ">":
            name_end = next(
                end
                for end in range(start + 2, position + 1)
                if text[end] in string.whitespace + "/>"
            )
            name = text[start + 1 : name_end]
            return name.lower() if name.isascii() else name, position + 1
    return None


def html_to_text(text):
    chars, position, skipped_tag = [], 0, None
    while position < len(text):
        tag = _parse_tag_at(text, position)
        if skipped_tag:
            skipped_tag, position = (
                (None, tag[1])
                if tag and tag[0] == f"/{skipped_tag}"
                else (skipped_tag, position + 1)
            )
        elif text.startswith("<!--", position):
            end = text.find("-->", position + 4)
            position = len(text) if end < 0 else end + 3
        elif tag:
            skipped_tag = (
                tag[0] if tag[0] in ("figcaption", "script", "style") else None
            )
            position = tag[1]
        else:
            chars.append(text[position])
            position += 1
    return "\n".join(
        line
        for line in html.unescape("".join(chars)).split("\n")
        if line and not line.isspace()
    )


def fold(text):
    return "".join(
        c for c in unicodedata.normalize("NFKD", text) if unicodedata.combining(c) == 0
    )


def _split_runs(text):
    for is_word, run in groupby(
        text, lambda c: c == "_" or unicodedata.category(c)[0] in "LN"
    ):
        yield is_word, "".join(run)


def extract_words(text):
    return [run for is_word, run in _split_runs(text) if is_word]


def clean_tokens(text):
    runs = _split_runs(html_to_text(fold(text.lower())))
    return [
        token
        for is_word, run in runs
        for token in ([run] if is_word else run)
        if not token.isspace()
    ]


def combine_title_and_content(row):
    if row["title"] is None or row["content"] is None:
        return None
    return f"Título: {row['title'].strip()}; Conteúdo: {row['content'].strip()}"


def extract_terms(normalized_text):
    return [word for word in extract_words(normalized_text.lower()) if len(word) > 1]


def fit_idf(documents):
    doc_freqs = Counter(term for terms in documents for term in set(terms))
    return doc_freqs, {
        term: math.log((1 + len(documents)) / (1 + n)) + 1
        for term, n in doc_freqs.items()
    }


def compute_tfidf(terms, idf):
    weights = {term: n * idf[term] for term, n in Counter(terms).items() if term in idf}
    l2_norm = math.hypot(*weights.values())
    return {term: weight / l2_norm for term, weight in weights.items()}


def predict_tree(nodes, weights):
    node = nodes[0]
    while node["term"] is not None:
        weight = weights.get(node["term"])
        node = nodes[
            node[
                (
                    "missing"
                    if weight is None
                    else "below" if weight < node["threshold"] else "above"
                )
            ]
        ]
    return node["leaf"]


def class_probabilities(trees, weights):
    margins = [
        sum(
            predict_tree(tree["nodes"], weights)
            for tree in trees
            if tree["class_code"] == code
        )
        for code in range(4)
    ]
    return (np.exp(margins) / np.exp(margins).sum()).tolist()


def parse_vector(text, dim=64):
    try:
        values = json.loads(text or "")
    except ValueError:
        return None
    is_valid = isinstance(values, list) and all(
        type(x) in (int, float) and math.isfinite(x) for x in values
    )
    return [float(x) for x in values] if is_valid and len(values) == dim else None


def distances(points, others):
    return np.array(
        [np.linalg.norm(others - point, axis=1) for point in points]
    ).reshape(len(points), len(others))


def silhouette_scores(points, clusters):
    masks = {cluster: clusters == cluster for cluster in set(clusters)}
    scores = []
    for point, own_cluster in zip(points, clusters):
        dists = np.linalg.norm(points - point, axis=1)
        n_others = masks[own_cluster].sum() - 1
        intra_dist = dists[masks[own_cluster]].sum() / max(n_others, 1)
        inter_dist = min(
            dists[mask].mean()
            for cluster, mask in masks.items()
            if cluster != own_cluster
        )
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist) if n_others else 0.0
        )
    return np.array(scores)


def fit_lloyd_kmeans(points, centroids, tolerance, max_iterations=500):
    """Run Lloyd's algorithm and return the final centroids and the iteration count."""
    for iteration in range(1, max_iterations + 1):
        assignments = distances(centroids, points).argmin(axis=0)
        cluster_points = [
            points[assignments == cluster] for cluster in range(len(centroids))
        ]
        new_centroids = np.array(
            [
                members.mean(axis=0) if len(members) else old
                for members, old in zip(cluster_points, centroids)
            ]
        )
        shift, centroids = ((new_centroids - centroids) ** 2).sum(), new_centroids
        if shift <= tolerance * points.var(axis=0).mean():
            break
    return centroids, iteration


def best_inertia(points, tolerance, n_starts=30):
    rng = np.random.default_rng(7)
    fits = [
        fit_lloyd_kmeans(points, rng.choice(points, 4, replace=False), tolerance)[0]
        for _ in range(n_starts)
    ]
    return min(
        (distances(centroids, points).min(axis=0) ** 2).sum() for centroids in fits
    )


def within_cluster_sum_of_squares(points, clusters):
    return sum(
        ((points[clusters == c] - points[clusters == c].mean(axis=0)) ** 2).sum()
        for c in set(clusters)
    )


def deduplicate_by_content(rows, id_col):
    return {row["content"]: row for row in sorted(rows, key=lambda row: -row[id_col])}


def is_example(label):
    return combine_title_and_content(label) is not None and label["target"] in CLASSES


class ReferenceCorpus:
    """In-memory copy of a directory of tables, with derived per-article values keyed by ``doc_id``."""

    def __init__(self, folder):
        self.folder = folder
        self.articles = {row["doc_id"]: row for row in self.rows("articles")}
        self.labels = self.rows("hand_labels")
        self.stop_words = {row["word"] for row in self.rows("stop_words")}
        self.combined = {
            doc_id: text
            for doc_id, row in self.articles.items()
            if (text := combine_title_and_content(row)) is not None
        }

    def rows(self, table_name):
        return read_rows(self.folder, table_name)

    def per_article(self, values):
        """Extend ``values`` to all articles, filling in None for those without text."""
        return {doc_id: values.get(doc_id) for doc_id in self.articles}

    @cached_property
    def plain(self):
        return {doc_id: html_to_text(text) for doc_id, text in self.combined.items()}

    @cached_property
    def n_tokens(self):
        tokenizer = Tokenizer.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )
        tokenizer.encode_special_tokens = True
        encodings = tokenizer.encode_batch(
            list(self.plain.values()), add_special_tokens=False
        )
        return dict(zip(self.plain, map(len, encodings)))

    @cached_property
    def fitting(self):
        return {doc_id: n for doc_id, n in self.n_tokens.items() if n <= 8191}

    @cached_property
    def tokens(self):
        return {doc_id: clean_tokens(text) for doc_id, text in self.combined.items()}

    @cached_property
    def lemmas(self):
        pairs = sorted((row["form"], row["lemma"]) for row in self.rows("lemma_forms"))
        return {
            form: sorted({lemma for _, lemma in group})
            for form, group in groupby(pairs, lambda pair: pair[0])
        }

    def base_forms(self, tokens):
        return [
            self.lemmas.get(token, [token])[0]
            for token in tokens
            if token not in self.stop_words
        ]

    def terms_in(self, combined_text):
        return extract_terms(" ".join(self.base_forms(clean_tokens(combined_text))))

    @cached_property
    def normalized(self):
        return {
            doc_id: " ".join(self.base_forms(tokens))
            for doc_id, tokens in self.tokens.items()
        }

    @cached_property
    def terms(self):
        return {doc_id: extract_terms(text) for doc_id, text in self.normalized.items()}

    @cached_property
    def cloud_terms(self):
        """Each article's word cloud terms in order, with stop words replaced by None."""
        stop_words = {word.lower() for word in self.stop_words}
        words_by_doc = {
            doc_id: [
                None if word in stop_words else word
                for word in extract_words(text.lower())
                if not word.isdecimal()
            ]
            for doc_id, text in self.plain.items()
        }
        vocabulary = {word for words in words_by_doc.values() for word in words if word}
        singular = {
            w: w[:-1]
            for w in vocabulary
            if w.endswith("s") and not w.endswith("ss") and w[:-1] in vocabulary
        }
        return {
            doc_id: [singular.get(word, word) for word in words]
            for doc_id, words in words_by_doc.items()
        }

    @cached_property
    def stored_weights(self):
        idf = {row["term"]: row["idf"] for row in self.rows("model_terms")}
        return {
            doc_id: compute_tfidf(terms, idf) for doc_id, terms in self.terms.items()
        }

    @cached_property
    def probabilities(self):
        trees = self.rows("model_trees")
        return {
            doc_id: class_probabilities(trees, weights)
            for doc_id, weights in self.stored_weights.items()
        }

    @cached_property
    def by_trees(self):
        return {
            doc_id: CLASSES[np.argmax(scores)]
            for doc_id, scores in self.probabilities.items()
        }

    @cached_property
    def vectors(self):
        attempts = sorted(self.rows("article_vectors"), key=lambda row: row["attempt"])
        return {
            row["doc_id"]: vector
            for row in attempts
            if (vector := parse_vector(row["embedding"]))
        }

    @cached_property
    def is_training(self):
        """Whether each embedded article is in the training set, i.e. its title matches no hand label."""
        labelled_titles = {label["title"] for label in self.labels}
        return {
            doc_id: row["title"] not in labelled_titles
            for doc_id, row in self.articles.items()
            if doc_id in self.vectors
        }

    @cached_property
    def training_ids(self):
        return [
            doc_id for doc_id, is_training in self.is_training.items() if is_training
        ]

    def scaled(self, doc_ids):
        train_vectors = np.array([self.vectors[doc_id] for doc_id in self.training_ids])
        stddevs = np.where(
            np.ptp(train_vectors, axis=0) == 0, 1.0, train_vectors.std(axis=0)
        )
        return (
            np.array([self.vectors[doc_id] for doc_id in doc_ids])
            - train_vectors.mean(axis=0)
        ) / stddevs

    @cached_property
    def components(self):
        """The sign-normalized principal components and their explained variance ratios."""
        _, singular_values, directions = np.linalg.svd(
            self.scaled(self.training_ids), full_matrices=False
        )
        sign_normalized = [
            direction * np.sign(direction[np.abs(direction).argmax()])
            for direction in directions
        ]
        return (
            np.array(sign_normalized),
            singular_values**2 / (singular_values**2).sum(),
        )

    def coordinates(self, doc_ids, n_components):
        return self.scaled(doc_ids) @ self.components[0][:n_components].T

    def latest_model(self, model_name):
        versions = [
            row
            for row in self.rows("cluster_models")
            if row["model_name"] == model_name
        ]
        return max(versions, key=lambda row: row["version_id"])

    def points(self, model):
        scaled = (np.array(list(self.vectors.values())) - model["means"]) / model[
            "scales"
        ]
        return (
            scaled
            if model["components"] is None
            else scaled @ np.array(model["components"]).T
        )

    def clusters(self, model):
        assignments = distances(
            np.array(model["centroids"]), self.points(model)
        ).argmin(axis=0)
        return dict(zip(self.vectors, assignments.tolist()))

    def categories(self, model_name):
        return {
            doc_id: CLUSTER_CLASSES[model_name][c]
            for doc_id, c in self.clusters(self.latest_model(model_name)).items()
        }

    @cached_property
    def test_labels(self):
        """The first label of each body, keyed by the body's first embedded article. Unknown classes are dropped."""
        labels = deduplicate_by_content(self.labels, "label_id")
        embedded = deduplicate_by_content(
            [self.articles[doc_id] for doc_id in self.is_training], "doc_id"
        )
        labels_by_doc = {
            row["doc_id"]: labels[content]
            for content, row in embedded.items()
            if content in labels
        }
        return {
            doc_id: label
            for doc_id, label in labels_by_doc.items()
            if label["target"] in CLASSES
        }
