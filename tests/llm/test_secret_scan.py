"""All credentials in this module are fake test data."""

import hashlib
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablewright.llm.queries import secret_findings
from tablewright.llm.secret_scan import BASE_KINDS, find_secrets, scan_secrets
from tests.llm.corpus import (
    assert_scales_linearly,
    cpu_seconds,
    documents,
    edge_case_records,
    peak_memory_bytes,
    sample_texts,
)
from tests.support import bag, rows


def found(text, *kinds):
    return [
        text[start:end]
        for kind, start, end, *_ in find_secrets(text.encode())
        if kind in kinds
    ]


@pytest.mark.parametrize(
    "text",
    [
        "db_pwd = 'n0t!Real'",
        "export DB_PASS=n0t!Real",
        '{"user": "u", "clientSecret": "n0t!Real"}',
        "database:\n  passphrase: n0t!Real  # rotated",
        "private_key: |\n  n0t!Real",
        "<config><Password>n0t!Real</Password></config>",
        '<add key="ApiKey" value="n0t!Real"/>',
        "define('AUTH_TOKEN', 'n0t!Real');",
        'x = os.environ.get("SECRET", "n0t!Real")',
        'settings["signing_key"] = f"n0t!Real"',
        "const authToken: string = `n0t!Real`;",
        'accessKey := """n0t!Real"""',
        "tool --password n0t!Real --verbose",
        'connection = "Server=db;Pwd=n0t!Real;Port=1"',
        'a = "n0t!Real"\nb = a\nlogin(user="x", password=b)',
        'A=n0t!Real\nPASSWORD="${A}"',
        '$a = "n0t!Real"; $config = ["pwd" => $a];',
    ],
)
def test_detects_literal_that_flows_into_sensitive_name(text):
    assert found(text, "literal") == ["n0t!Real"]


@pytest.mark.parametrize("depth", [1, 2, 3, 50, 3000])
def test_detects_nested_literals_at_any_depth(depth):
    assert found(f'cmd="run --env={"OPTS=" * depth}db.pwd=n0t!Real"', "literal") == [
        "n0t!Real"
    ]
    assert found(
        f"""a = '''b = "c = 'd = `{"e:" * depth}pwd=n0t!Real` ' " '''""", "literal"
    ) == ["n0t!Real"]


@pytest.mark.parametrize(
    ("text", "secret"),
    [
        ("DB_PASS={}", "CorrectHorseBatteryStaple"),
        ("password: {}", "CorrectHorseBatteryStaple"),
        ('url = "Server=db;Pwd={};"', "CorrectHorse"),
        ('passphrase = "{}"', "correct horse battery staple"),
    ],
)
def test_detects_passphrases(text, secret):
    assert found(text.format(secret), "literal") == [secret]


@pytest.mark.parametrize(
    "text",
    ['secret = "ChangeMe123"', 'token = "Please enter your Token"', "pwd = someValue"],
)
def test_unlikely_secret_is_reported_with_low_score(text):
    scores = [
        score
        for kind, *_, score in find_secrets(text.encode(), min_score=0.1)
        if kind == "literal"
    ]
    assert len(scores) == 1 and scores[0] < 0.5


NAMES = st.sampled_from(["a", "b", "c", "password"])


@given(
    st.lists(
        st.tuples(
            NAMES,
            st.sampled_from(["=", "+="]),
            st.lists(NAMES | st.none(), min_size=1, max_size=3),
        )
    )
)
def test_taint_tracking_matches_simulated_execution(statements):
    """A `None` operand represents a new literal. Unassigned variables contribute no literals."""
    lines, literals_by_name, leaked = [], {}, set()
    for line_no, (name, operator, operands) in enumerate(statements):
        terms = [
            operand or f"n0t!Real{line_no}x{i}" for i, operand in enumerate(operands)
        ]
        lines.append(
            f"{name} {operator} {' + '.join(term if term in operands else repr(term) for term in terms)}"
        )
        rhs_literals = [
            literal
            for term in terms
            for literal in (
                literals_by_name.get(term, []) if term in operands else [term]
            )
        ]
        literals_by_name[name] = {
            *rhs_literals,
            *(literals_by_name.get(name, []) if operator == "+=" else []),
        }
        leaked |= literals_by_name[name] if name == "password" else set()
    assert sorted(found("\n".join(lines), "literal")) == sorted(leaked)


def test_concatenated_literals_are_scored_together_and_reported_separately():
    assert found('a = "n0"\nb = "t!"\nb += "Re"\nsecret = a + b + "al"', "literal") == [
        "n0",
        "t!",
        "Re",
        "al",
    ]


@pytest.mark.parametrize(
    "text",
    [
        'colour = "n0t!Real"',
        'a = "n0t!Real"\na = ask()\npassword = a',
        'password_file = "/etc/App1/pass"',
        "password = request.form.password2\ntoken = make_token2(user)",
        'password = "${VAULT_PASSWORD}"\nsecret = "ChangeMe123"\ntoken = "Please enter your Token"',
        'if password == "n0t!Real": pass',
        "The secret: Nobody knows.",
    ],
)
def test_ignores_non_secret_values(text):
    assert found(text, "literal") == []


def test_base_kinds_boundary_cases():
    assert found("é Api_Key' : \"abcdefgh token=abcdefg ſecret=abcdefgh", "assign") == [
        "Api_Key' : \"abcdefgh"
    ]
    assert found(f"AKIA{'X' * 11} AKIA{'X' * 12}", "access") == [f"AKIA{'X' * 12}"]
    assert found(f"{'a' * 31} {'A' * 32} {'0' * 32}", "hex") == ["0" * 32]


@pytest.mark.parametrize(
    "piece",
    [
        "a=",
        "pwd=A1",
        "pwd=${a}1X",
        'a="',
        "a = a + a\n",
        'token += "x"\n',
        '"a="+',
        "a='''",
        "--a ",
        "a.",
        "a:b:",
    ],
)
def test_adversarial_input_takes_linear_time_and_memory(piece):
    assert_scales_linearly(
        lambda text: find_secrets(text.encode()),
        lambda repeats: 'a = "x"\n' + piece * repeats + " (",
    )


def test_repeated_self_concatenation_stays_within_time_and_memory_limits():
    text = 'a = "n0t!"\n' + "a = a + a\n" * 200_000 + "password = a"
    assert found(text, "literal") == ["n0t!"]
    assert (
        cpu_seconds(lambda: found(text)) < 15
        and peak_memory_bytes(lambda: found(text)) < 100 << 20
    )


def test_scans_and_redacts_edge_case_rows(spark):
    scanned_df = scan_secrets(
        documents(spark, [*edge_case_records(), (9, "é pwd = 'n0t!Real' # é")])
    )
    expected = [record[:2] for record in edge_case_records()] + [
        (9, "é pwd = '[LITERAL]' # é")
    ]
    assert rows(scanned_df, "doc_id", "redacted_text") == bag(*expected)


def test_sample_corpus_matches_reference(spark, sample_tables):
    def build_expected_row(doc_id, text):
        assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
        spans_by_kind = [
            [
                match.span()
                for match in re.finditer(assignment_pattern, text)
                if len(match[2]) >= 8
            ],
            [
                match.span()
                for match in re.finditer("AKIA[A-Z0-9]+", text)
                if len(match[0]) >= 16
            ],
            [
                match.span()
                for match in re.finditer("[0-9a-f]+", text)
                if len(match[0]) >= 32
            ],
        ]
        sorted_spans = sorted(
            (start, kind, end)
            for kind, spans in enumerate(spans_by_kind)
            for start, end in spans
        )
        serialized_spans = ",".join(
            f"{BASE_KINDS[kind]}:{start}:{end}" for start, kind, end in sorted_spans
        )
        return (
            doc_id,
            *map(len, spans_by_kind),
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )

    expected = [build_expected_row(*record) for record in sample_texts(sample_tables)]
    assert rows(secret_findings(spark, sample_tables).drop("spans", "n_spans")) == bag(
        *expected
    )
