"""Edge-case input rows for the jobs. All data, including the attack payloads, is synthetic."""

from __future__ import annotations

import math
from datetime import UTC, datetime, timedelta
from itertools import cycle

TEXTS = (
    (None, None),
    ("", ""),
    ("", None),
    (" \t", "\u3000\x1c"),
    ("a", None),
    (None, "ab"),
    ("\xa0/pad\x85", "\x1f x=1 \u2003"),
    ("\u200b/zero-width\u200b", "tab\tand\nline\r\nbreak"),
    ("/İSTANBUL?ẞ=ǅ", "Ⓐ𝐀²①٣½😀"),
    ("/q?id=1' UNION SELECT sleep(1)--", "unionload description"),
    ("/q?a=../../%00|$(id)", "<IMG onerror=x>%3Cscript%3E union+select"),
    ("?only=query?again", 'say ""hi"", \\ back\\'),
    ("/nul\x00byte", "NULL"),
    ("/long", "é=1&" * 3000 + "tail"),
    ("/same", "a" * 5000),
)
METHODS = (None, "", " ", " get ", "poßt", "Put\xa0", "ＧＥＴ", "😀")
LABELS = (
    *(
        "0",
        "1",
        " 1 ",
        "+1",
        ".5",
        "1.",
        "1e0",
        "-0.9",
        "2",
        "-1",
        "2147483647.9",
        "-2147483648.9",
    ),
    *(
        "2147483648",
        "1e40",
        "1e999",
        "1e-999",
        "ATTACK",
        "\xa0Benign\t",
        "BENİGN",
        None,
        "",
        " ",
    ),
    *("True", "1d", "0x1", "1_0", "inf", "NaN", "١", "1 1", "."),
)

_HEADER = ",Method,URL,content,classification"
CSV_TEXTS = (
    None,
    "",
    "\ufeff",
    "\n\r\n\n",
    _HEADER,
    f"\ufeff\n{_HEADER}\r\n\r\nNormal,GET,/a,,0\r\nNormal,GET,/short\r\n",
    f'{_HEADER}\nAnomalous,POST,"/b,c","two\r\n\nlines ""quoted""",1',
    f'{_HEADER}\nNormal,GET,/5"inch,back\\,0\n"",NA,"null", NA ,"0"\n,\n""\n',
    f'{_HEADER}\nNormal,GET,"/closed"then,"""\n"",\n""",maybe\n',
    f'{_HEADER}\nNormal,GET,/fine,,0\nNormal,GET,"/cut ""off\nhere',
    f"{_HEADER}\nNormal,GET,/a,,0,one too many\n",
    f"{_HEADER}\nNormal,GET,/a,,0,\n",
    '\ufeff"first\ncolumn", classification ,URL,"Method",URL,Host\nx,1,/one,get,/two,shop\n',
    ",Method,URL,classification,,host,a.b `c`,Label\nx,GET,/odd-names,0,1,2,3,4\n",
    "Method,URL,classification\nGET,/no-label-column,0\n",
    ",method,url\nNormal,GET,/lower-case\n",
    f'{_HEADER}\nNormal,POST,/big,"{"x,y" * 20000}",0\n',
)

_NOON = datetime(2026, 3, 1, 12, tzinfo=UTC)
_TIMES = (
    None,
    _NOON,
    _NOON - timedelta(microseconds=1),
    datetime(1969, 12, 31, 23, 5, tzinfo=UTC),
)


def _build_request_rows() -> list[dict]:
    cases = [(text, label) for text in TEXTS for label in ("0", "1", "normal", "0")]
    cases += [(("/labels", None), label) for label in LABELS * 2]
    cases += [(("/flood", "a=1"), "1")] * 700
    row_ids = [-5, 2**62, *range(10**9, 10**9 + len(cases))]
    return [
        {
            "row_id": row_id,
            "method": method,
            "url": url,
            "content": body,
            "classification": label,
            "host": host,
        }
        for row_id, ((url, body), label), method, host in zip(
            row_ids, cases, cycle(METHODS[:7]), cycle((None, ""))
        )
    ]


def _build_traffic_rows() -> list[dict]:
    requests = [
        {
            "request_id": -i,
            "received_at": received_at,
            "method": method,
            "url": url,
            "content": body,
        }
        for i, ((url, body), method, received_at) in enumerate(
            zip(TEXTS * 2, cycle(METHODS), cycle(_TIMES)), 1
        )
    ]
    return [row | {"logged_at": _NOON} for row in requests * 2 + requests[9:10] * 300]


def _build_prediction_rows() -> list[dict]:
    predictions_by_run = {
        100: [
            (1, 1, 1.0),
            (0, 1, 1.0),
            (0, 0, 0.0),
            (1, 0, -0.0),
            (1, 1, 0.07),
            (0, 0, 0.29),
        ],
        101: [(1, 1, 0.9), (1, 1, 0.8)],
        102: [(1, 0, 0.3)],
        103: [
            (None, 1, 0.5),
            (2, 1, 0.5),
            (1, None, None),
            (1, 1, math.nan),
            (0, 1, 1.01),
        ],
        104: [(n % 2, n % 3 % 2, 0.5 + n % 3 * 2**-53) for n in range(12)],
    }
    return [
        {
            "run_id": run_id,
            "row_id": 10**9 - 2 + n,
            "y_true": y_true,
            "y_pred": y_pred,
            "y_score": y_score,
        }
        for run_id, predictions in predictions_by_run.items()
        for n, (y_true, y_pred, y_score) in enumerate(predictions)
    ]


def _build_search_log_rows() -> list[dict]:
    scores_by_candidate = {
        (100, 0.1): [0.1, 0.2, 0.3],
        (100, 1.0): [0.3, 0.2, 0.1],
        (100, 10.0): [0.1] * 7,
        (100, 20.0): [0.9, math.inf],
        (101, 1.0): [None, 0.5],
        (101, 2.0): [math.nan],
        (102, math.nan): [0.5],
        (102, math.inf): [0.5],
    }
    return [
        {
            "search_id": search_id,
            "c_value": c_value,
            "fold": fold,
            "subset": subset,
            "metric": metric,
            "score": score,
        }
        for (search_id, c_value), scores in scores_by_candidate.items()
        for fold, score in enumerate(scores)
        for subset, metric in (
            ("test", "roc_auc"),
            ("train", "f1"),
            ("Test", "f1"),
            ("test", "x"),
        )
    ]


def _build_model_feature_rows() -> list[dict]:
    features = [
        (-1, "tfidf__ /q", None, 2.0),
        (-1, "tfidf__aaa", 0.0, 1.0),
        (-1, "categorical__method_", None, 1.0),
        (-2, 'tfidf__ ",\\', 1.5, -1e-12),
        (-2, "tfidf__😀\n ", 1.5, -1e-12),
    ]
    return [
        {
            "model_id": model_id,
            "feature_index": 0,
            "feature": name,
            "idf": idf,
            "coefficient": coefficient,
        }
        for model_id, name, idf, coefficient in features
    ]


EDGE_CASE_ROWS = {
    "http_requests": _build_request_rows(),
    "request_files": [
        {
            "file_id": 1000 + n,
            "file_name": "same name.csv",
            "uploaded_at": _NOON,
            "csv_text": text,
        }
        for n, text in enumerate(CSV_TEXTS)
    ],
    "live_requests": _build_traffic_rows(),
    "scored_requests": _build_prediction_rows(),
    "fold_scores": _build_search_log_rows(),
    "stored_models": [
        {
            "model_id": -1,
            "model_name": "no usable term",
            "saved_at": _NOON,
            "intercept": -800.0,
        },
        {
            "model_id": 0,
            "model_name": "no feature",
            "saved_at": _NOON,
            "intercept": 0.0,
        },
    ],
    "model_features": _build_model_feature_rows(),
}
