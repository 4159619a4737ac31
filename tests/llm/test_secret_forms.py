"""Keys and tokens in the forms that files and logs give them. All credentials here are made up for the test."""

import base64
import json
import time

import pytest

from ledgerlake.llm import secrets

KEY = bytes([0x30, 41, 2, 1, 1, 4, 32, *range(32), 0xA0, 2, 5, 0])


def field(data):
    return len(data).to_bytes(4) + data


def encoded(data):
    return base64.b64encode(data).decode()


OPENSSH = secrets.OPENSSH + field(b"none") + field(b"none") + field(b"") + (1).to_bytes(4) + field(field(b"ssh-ed25519") + field(bytes(32))) + field(bytes(range(64)))
ARMOURED = f"-----BEGIN EC PRIVATE KEY-----\n{encoded(KEY)}\n-----END EC PRIVATE KEY-----\n"


@pytest.mark.parametrize("header", [' {"alg":"HS256"}', '{ "alg": "HS256"}', '{\n "alg": "HS256"}', '\n{"alg":"HS256"}', '{"alg":"HS256"}'])
def test_token_headers_may_hold_white_space(header):
    token = ".".join(base64.urlsafe_b64encode(part.encode()).decode().rstrip("=") for part in (header, json.dumps({"sub": "made up"}), "signature"))
    for before in ("", "Its value: ", "Clientsession.name."):
        assert secrets.spans(f"{before}{token} and more") == [("token", len(before), len(before) + len(token))]


@pytest.mark.parametrize("key", [KEY, OPENSSH], ids=["der", "openssh"])
def test_bare_keys_end_by_their_own_lengths(key):
    text = encoded(key)
    wrapped = text[:40] + "\n" + text[40:]
    for before, value, after in (("", text, ""), ("at /keys/", text, " is it"), ("Made up:\n", wrapped, "\nmore words"), ("", text.rstrip("="), "\n")):
        assert secrets.spans(before + value + after) == [("key", len(before), len(before) + len(value))]


def test_an_armoured_key_encoded_once_more():
    for text in (encoded(ARMOURED.encode()), encoded(ARMOURED.strip().encode()), base64.encodebytes(ARMOURED.encode()).decode().strip()):
        assert secrets.spans(f"tls.key: {text}\nkind: Secret") == [("key", 9, 9 + len(text))]
    assert [k for k, _, _ in secrets.spans(ARMOURED)] == ["key"]
    assert secrets.spans(encoded(ARMOURED.replace("MC", "AA").encode())) == []


def test_a_marker_with_empty_fields_is_no_key():
    assert secrets.spans(encoded(secrets.OPENSSH + bytes(20))) == []
    assert secrets.spans(encoded(secrets.OPENSSH + bytes(11) + b"\1" + bytes(8))) == []
    assert secrets.spans(encoded(OPENSSH + b"more")) == []


def test_hex_keys():
    assert ("key", 5, 5 + 2 * len(KEY)) in secrets.spans("key: " + KEY.hex())


def test_long_texts_take_time_in_proportion():
    for piece in ("M" * 20 + " ", "b3BlbnNzaC1rZXktdjEA", "/MIIEowIBAAKCAQEA", "eeeeeeeeeeee.a.", "LS0tLS1CRUdJTi\n", encoded(KEY[:30]) + "\n"):
        began = time.perf_counter()
        secrets.spans(piece * (400_000 // len(piece)))
        assert time.perf_counter() - began < 5, piece
