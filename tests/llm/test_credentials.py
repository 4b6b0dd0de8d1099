"""Tests for secret scanning. All credentials in this file are fake."""

import random

from footfall.llm.credentials import find_secrets
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, create_corpus_df, table
from tests.support import rows

KEY_LINES = ["-----BEGIN MADE UP KEY-----", "N0tReal" * 7, "-----END MADE UP KEY-----"]
KEY = "\n".join(KEY_LINES)
INDENTED_KEY = "\n  ".join(KEY_LINES)

LITERAL_CASES = {
    'é😀 db_password: str = "made up!9"': ["made up!9"],
    '{"clientSecret": "n0t-real#1", "user": "someone1"}': ["n0t-real#1"],
    "auth:\n  private_key: n0t$real$2\n  port: 80801234": ["n0t$real$2"],
    "export DB_PWD=n0treal3 && run --access-key=n0treal4": ["n0treal3", "n0treal4"],
    "<passphrase>n0treal5</passphrase> 'pw' => 'n0treal6'": ["n0treal5", "n0treal6"],
    'a := "n0t"\nb = a + "real7"\nc = "unused99"\nsettings["apiKey"] = b': [
        "n0t",
        "real7",
    ],
    'X=n0treal8\nTOKEN="${X}"': ["n0treal8"],
    'x = "0ld-value"\nx = "n0treal9"\nsecret = x\nx = "l4ter-value"': ["n0treal9"],
    'secret = "n0t"\nsecret += "real10"': ["n0t", "real10"],
    'Example: password = "n0t\\"real11"': ['n0t\\"real11'],
    'password = getpass()\ntoken = os.environ["T"]\nsecret = $UNSET\npassword == "abc123!"': [],
    'password = "********"\nsecret = "<your secret>"\ntoken_count = "123456"\nkey = "name"': [],
    "The secret: nobody knows. A compass: north12": [],
    f'PRIVATE_KEY = """\n{KEY}\n"""': [KEY],
    f"signing_key: |\n  {INDENTED_KEY}\nport: 80801234": [INDENTED_KEY],
    'files: |\n  user: someone1\n  pwd: n0treal13\ns = """\npw = "n0treal14"\n"""': [
        "n0treal13",
        "n0treal14",
    ],
    '<add key="DbPassword" value="n0treal15"/><add key="Port" value="80801234"/>': [
        "n0treal15"
    ],
    "env:\n- name: API_TOKEN\n  value: n0treal16\nENV DB_PASS n0treal17": [
        "n0treal16",
        "n0treal17",
    ],
    "define('DB_PASSWORD', 'n0treal18'); db.setPassword('n0treal19')": [
        "n0treal18",
        "n0treal19",
    ],
    't = os.getenv("TOKEN", "n0treal20")\nk = "n0treal21"\nm.put("secret", k)': [
        "n0treal20",
        "n0treal21",
    ],
    'a = "n0t"\nb = "real22"\nsecret = f"{a}-{b}"': ["n0t", "real22"],
    "A=n0treal23\nTOKEN=${A}tail24": ["n0treal23", "tail24"],
    'url = "postgres://app:n0treal25@db.example.com:5432/shop"': ["n0treal25"],
    'db.setPassword(typed_in2); m.put("token", row_7); fields = ("password", "username")': [],
    "http://app:${UNSET}@example.com:8080/a and http://example.com:8080/a@b": [],
    "secret: >\n  The butler did it, and nobody\n  ever found out.": [],
}


def literals(text: str, spans) -> list[str]:
    return [text[start:end] for start, kind, end, *_ in spans if kind == "literal"]


def test_detects_literals_that_flow_into_credential_names(spark):
    actual = rows(find_secrets(create_corpus_df(spark, LITERAL_CASES)))
    assert {
        text: literals(text, spans) for text, (_, spans) in zip(LITERAL_CASES, actual)
    } == LITERAL_CASES


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        *"\"' :=\né😀",
        "Token",
        "api_key=",
        "toKen",
        "AKIA",
        "ABCD1234",
        "0123abcdef4",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 50))) for _ in range(2000)
    ] + EDGE_CASE_TEXTS
    actual = rows(find_secrets(create_corpus_df(spark, texts)))
    for doc_id, spans in actual:
        base_spans = [
            (kind, start, end) for start, kind, end, *_ in spans if kind != "literal"
        ]
        assert base_spans == brute_force.secret_spans(texts[doc_id])
    assert len({span[1] for _, spans in actual for span in spans}) == 4


def test_handles_long_assignment_chains_pathological_inputs_and_null_ids(spark):
    chain_text = 'v = "n0treal12"\n' + "v = v + v\n" * 20_000 + "password = v"
    long_texts = [
        "z-" * 100_000 + " ; =",
        "z" * 200_000 + "=1",
        "k='" * 50_000,
        "<z>" * 50_000,
    ]
    long_texts += [
        " k: |\n" * 50_000,
        "k=" * 50_000 + "f(",
        "://a:" * 50_000,
        "k=`\n" * 50_001,
    ]
    records = [(None, chain_text), (None, chain_text), *enumerate(long_texts)]
    actual = rows(find_secrets(table(spark, records)))
    assert [literals(chain_text, spans) for _, spans in actual] == [
        ["n0treal12"]
    ] * 2 + [[]] * len(long_texts)
