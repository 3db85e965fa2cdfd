"""Small test tables covering edge cases. All data is synthetic, including the malformed HTML and JSON."""

import json
from datetime import UTC, datetime, timedelta

import numpy as np

from newsloom.categories import CLASSES

VECTOR_DIM = 64
START_TIME = datetime(2024, 3, 1, 22, 30, tzinfo=UTC)
TOPIC_WORDS = (
    ("pesquisa", "pesquisas", "átomo", "célula", "tese"),
    ("festa", "festas", "palestra", "música", "feira"),
    ("aviso", "avisos", "horário", "obra", "portaria"),
    ("vaga", "vagas", "edital", "estágio", "bolsa"),
)
FILLER_WORDS = (
    "de",
    "a",
    "não",
    "Portal",
    "campus",
    "2024",
    "gás",
    "mass",
    "mas",
    "hoje",
    "canto",
    "reitoria central",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\u00a0\u2003\x1c",
    " padded\u3000",
    "padded",
    "NA",
    'a "quoted", back\\slashed\r\ntext\\',
    "<p>a</p><figcaption>x <b>y</b></figcaption><p>b</p>",
    "<SCRIPT>if (a<b) '</p>'</script ><style x='>'>never closed",
    '1 < 2 <a title="x>y">z</a> <b never closed',
    "<!-- a > b --> after <!-- never closed",
    "a\n \n&nbsp;\n b &amp;lt; &#x1F600; &#0; &ccedil &nosuch;",
    "<b>Ação</b>, a&ccedil;o! A\u0301GUA &Eacute;poca",
    "nº 1ª ﬁ … Ø ß ł İstanbul ΟΔΟΣ ＜b＞wide＜/b＞ ½ x² ٣٤ snake_case 😀",
    "palavra " * 9000,
)


def make_topic_text(rng, class_code, n_words=30):
    words = [
        rng.choice(TOPIC_WORDS[class_code] if rng.random() < 0.4 else FILLER_WORDS)
        for _ in range(n_words)
    ]
    return f"<p>{' '.join(words)}.</p>"


def make_topic_vector(rng, class_code):
    vector = rng.normal(size=VECTOR_DIM) * np.linspace(0.5, 1.5, VECTOR_DIM)
    vector[class_code * 10 : class_code * 10 + 10 - class_code] += 5
    vector[-1] = 0.1
    return vector.round(5).tolist()


def _make_articles(rng):
    texts = [(f"Notícia {i}", make_topic_text(rng, i % 4)) for i in range(80)]
    texts += [("Boletim", "<p>Em breve.</p>")] * 60
    texts += [(f"Estranha {i}", text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    texts += [(text, f"corpo {i}") for i, text in enumerate(EDGE_CASE_TEXTS[:7])]
    texts += [("Outro título", texts[0][1]), ("Sem corpo", None), (None, None)]
    doc_ids = [*range(len(texts) - 2), -(2**63), 2**63 - 1]
    return [
        {
            "doc_id": doc_id,
            "title": title,
            "content": content,
            "target": "" if i % 2 else None,
            "published_at": (
                None if i % 11 == 0 else START_TIME + timedelta(hours=(-1) ** i * i)
            ),
        }
        for i, (doc_id, (title, content)) in enumerate(zip(doc_ids, texts))
    ]


def _make_hand_labels(articles):
    rows = [
        (article["title"], article["content"], CLASSES[i % 4])
        for i, article in enumerate(articles[:32])
    ]
    rows += [
        ("Retitled", articles[1]["content"], "Vagas"),
        ("Retitled too", articles[40]["content"], "Ciências"),
        (articles[41]["title"], articles[41]["content"], "vagas"),
        (articles[41]["title"], articles[41]["content"], "Eventos"),
        (articles[42]["title"], articles[42]["content"], None),
        (None, "no article has this body", "Informes"),
        ("Sem corpo", None, "Eventos"),
        ("Empty class", "", ""),
        *[("Outro boletim", "<p>Em breve.</p>", "Informes")] * 20,
    ]
    return [
        dict(zip(("label_id", "title", "content", "target"), (3 * i, *row)))
        for i, row in enumerate(rows)
    ]


def _make_article_vectors(rng, articles):
    bulletin_json = json.dumps(make_topic_vector(rng, 2))
    valid_json = json.dumps(make_topic_vector(rng, 0))
    rows = [
        (
            row["doc_id"],
            1,
            (
                bulletin_json
                if row["title"] == "Boletim"
                else json.dumps(make_topic_vector(rng, i % 4))
            ),
        )
        for i, row in enumerate(articles)
        if i % 13 != 5
    ]
    padding = ", 1" * (VECTOR_DIM - 1)
    invalid = [
        None,
        "",
        "[]",
        valid_json[:-9],
        valid_json + "]",
        f"{valid_json} x",
        "[1, 2]",
        f"[1, 1{padding}]",
        f"[1{padding},]",
        "7",
    ]
    invalid += [
        f"[{first}{padding}]"
        for first in (
            "null",
            "NaN",
            "nan",
            '"1"',
            "[1]",
            "1e999",
            "+1",
            "01",
            ".5",
            "1.",
        )
    ]
    invalid += [
        f"[{first}{padding}]"
        for first in ("-INF", '"NaN"', "true", "{}", "1 1", "1/*c*/", "0x1", "\u00a01")
    ]
    invalid += [
        valid_json + suffix for suffix in ("}", ",", ", 'end': true}", ',"end":true}')
    ]
    rows += [(5 + 13 * (i % 2) + i, 2 + i, text) for i, text in enumerate(invalid)]
    rows += [
        (50, 3, json.dumps([0] * VECTOR_DIM)),
        (51, 2, f" [ -2E-05\n{padding}\t]\r\n"),
        (52, 0, valid_json),
        (9999, 1, valid_json),
    ]
    rows += rows[:3]
    return [
        {
            "doc_id": doc_id,
            "attempt": attempt,
            "embedded_at": START_TIME + timedelta(days=attempt),
            "embedding": text,
        }
        for doc_id, attempt, text in rows
    ]


def _make_class_scores(rng):
    rows = [
        (
            model,
            split,
            None if split == "pool" else rng.integers(4),
            rng.dirichlet([0.4] * 4).round(2),
        )
        for model, split in [
            ("initial", "train"),
            ("initial", "test"),
            ("initial", "pool"),
            ("final", "test"),
        ]
        for _ in range(25)
    ]
    rows += [
        ("trial", "test", 1, [0.25] * 4),
        ("trial", "test", 1, [1.0, 0.0, -0.0, 1.0]),
    ]
    rows += [("trial", "Test", 0, [0.0] * 4)]
    rows += [
        ("initial", "pool", None, [top, 0.1, 0.1, 0.0])
        for top in (0.8, 0.7999999, 1.0, 0.9, 0.85, 0.95)
    ]
    rows += [
        ("initial", "test", label, [0.7, 0.1, 0.1, 0.1]) for label in (None, -1, 4)
    ]
    invalid = [None, [], [0.5, 0.5], [0.2] * 5] + [
        [value, 0.9, 0.0, 0.0] for value in (None, float("nan"), -0.1, 1.5)
    ]
    rows += [
        (model, split, 2, scores)
        for scores in invalid
        for model, split in [("broken", "test"), ("final", "pool")]
    ]
    scores = [
        {
            "score_id": i,
            "model_name": model,
            "doc_id": 7 if i % 3 == 0 else i * 3 // 2,
            "split": split,
            "label": label,
            "probability": probability,
            "scored_at": START_TIME + timedelta(minutes=37 * i),
        }
        for i, (model, split, label, probability) in enumerate(rows)
    ]
    return scores + scores[::4]


def make_post(
    post_id, modified="2024-03-01T09:30:00", title="Título", content="<p>Corpo</p>"
):
    return {
        "id": post_id,
        "modified": modified,
        "title": {"rendered": title},
        "acf": {"corpo": content, "extra": [1]},
    }


def _make_feed_pages(articles):
    unchanged_post = make_post(
        0, title=articles[0]["title"], content=articles[0]["content"]
    )
    edge_case_posts = [
        {},
        {"id": None, "title": "not an object", "acf": []},
        {
            "id": 2,
            "modified": "2024-02-30T00:00:00",
            "title": {"rendered": None},
            "acf": False,
        },
        make_post(500, "2024-03-01 09:30:00", "", ' a "b",\r\nc\\ '),
        make_post(501, "2024-03-01T09:30:00Z", "😀", "NA"),
        make_post(502, None, "first"),
        make_post(502, None, "second"),
    ]
    rows = [
        (1, 2, 500, None, None, "<html>error</html>"),
        (
            1,
            1,
            200,
            2,
            9,
            json.dumps([unchanged_post, make_post(1, "2024-03-02T00:00:00", "edited")]),
        ),
        (1, 2, 200, 7, 1, json.dumps([make_post(77, title="superseded fetch")])),
        (1, 2, 200, 2, 9, json.dumps(edge_case_posts)),
        (1, 3, 200, 2, 9, json.dumps([make_post(503, title="surplus page")])),
        (2, 1, 200, 3, 5, json.dumps([make_post(1, "2024-01-01T00:00:00", "stale")])),
        (2, 2, 200, 3, 5, json.dumps([make_post(504)])[:-5]),
        (2, 3, 200, 3, 5, json.dumps([make_post(505)]) + "<b>Warning</b>"),
        (3, 1, 200, 0, 0, " [ ] "),
        (3, 0, 200, 0, 0, json.dumps([make_post(506)])),
        (4, 1, None, None, None, None),
        (4, 2, 200, 2, 2, json.dumps([make_post(507)])),
        (5, 1, 200, None, 1, json.dumps([make_post(508)])),
        (6, 1, 200, 1, 1, '{"code": "error"}'),
        (6, 1, 200, 1, 1, "[{'id': 1}]"),
        (6, 1, 200, 1, 1, ""),
        (6, 1, 404, 1, 1, json.dumps([make_post(509)])),
        (7, 1, 200, 2**31 - 1, 3, json.dumps([make_post(510)])),
        (8, 1, 200, 1, 3, json.dumps([make_post(511)])),
    ]
    columns = (
        "crawl_id",
        "page_no",
        "http_status",
        "total_pages",
        "total_posts",
        "body",
    )
    fetches = [
        {"fetch_id": i, "fetched_at": START_TIME, **dict(zip(columns, row))}
        for i, row in enumerate(rows)
    ]
    return fetches + fetches[:4]


def _make_split_node(term, threshold, below, above, missing, gain=1.0):
    return {
        "term": term,
        "threshold": threshold,
        "below": below,
        "above": above,
        "missing": missing,
        "gain": gain,
    }


def _make_cluster_models(rng):
    def make_model(version_id, name):
        means = rng.normal(size=VECTOR_DIM) / 10
        scales = rng.uniform(0.8, 1.2, VECTOR_DIM)
        centroids = (
            np.array([make_topic_vector(rng, code) for code in rng.permutation(4)])
            - means
        ) / scales
        components = (
            np.linalg.svd(centroids - centroids.mean(axis=0)).Vh[:2]
            if name == "kmeans_pca"
            else None
        )
        return {
            "version_id": version_id,
            "model_name": name,
            "means": means.tolist(),
            "scales": scales.tolist(),
            "components": None if components is None else components.tolist(),
            "centroids": (
                centroids if components is None else centroids @ components.T
            ).tolist(),
        }

    models = [
        make_model(10, "kmeans"),
        make_model(9, "kmeans"),
        make_model(2, "kmeans_pca"),
        make_model(11, "kmeans_pca"),
    ]
    # Duplicate a centroid to get an empty cluster, since ties go to the lower index.
    models[3]["centroids"][3] = models[3]["centroids"][1]
    return models


def make_static_tables():
    """Build the word list and stored model tables."""
    keywords = ("pesquisa", "festa", "aviso", "vaga")
    lemmas = [(f"{keyword}s", keyword) for keyword in keywords] * 2
    lemmas += [
        ("canto", "canto"),
        ("canto", "cantar"),
        ("obra", "obrar"),
        ("obrar", "chain"),
    ]
    lemmas += [("de", "dar"), ("!", "Uau!")]
    leaves = [{"leaf": value} for value in (0.5, -0.5, 2.0, 3.0)]
    trees = [
        (
            code,
            [
                _make_split_node(keyword, 0.3, 2, 1, 3, 2.0 + code // 2),
                _make_split_node("campus", 0.2, 4, 5, 5),
                *leaves,
            ],
        )
        for code, keyword in enumerate(keywords[:3])
    ]
    trees += [
        (1, [{"leaf": 0.25}]),
        (2, [_make_split_node("unlisted", 0.1, 1, 2, 1), *leaves[:2]]),
    ]
    return {
        "stop_words": [
            {"word": word} for word in ("de", "a", "a", "não", "Portal", "mas")
        ],
        "lemma_forms": [{"form": form, "lemma": lemma} for form, lemma in lemmas],
        "theme_keywords": [
            {"keyword": keyword, "theme": theme}
            for keyword, theme in [
                *zip(keywords, CLASSES),
                ("vaga", "Vagas"),
                ("vaga", "Informes"),
                ("hoje", "Outros"),
            ]
        ],
        "model_terms": [
            {"term": term, "idf": 1 + i / 3}
            for i, term in enumerate([*keywords, "campus", "época"])
        ],
        "model_trees": [
            {"tree_id": i, "class_code": code, "nodes": nodes}
            for i, (code, nodes) in enumerate(trees)
        ],
        "cluster_models": _make_cluster_models(np.random.default_rng(1)),
    }


def build():
    """Build all test tables. The data is skewed: over a third of the articles share the same body."""
    rng = np.random.default_rng(0)
    articles = _make_articles(rng)
    return make_static_tables() | {
        "articles": articles[::-1],
        "hand_labels": _make_hand_labels(articles)[::-1],
        "article_vectors": _make_article_vectors(rng, articles),
        "class_scores": _make_class_scores(rng),
        "feed_pages": _make_feed_pages(articles),
    }
