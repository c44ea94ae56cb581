"""Links between weak parts. All names, keys and addresses are made up for the test."""

from __future__ import annotations

from laborcost.llm.credentials import credential_spans


def kinds(text: str) -> list[str]:
    return [kind for kind, *_ in credential_spans(text)]


def test_weak_parts_need_a_secret_near_them():
    key = "aB3dE6gH9jK2mN5pQ8sT1v"
    assert kinds("Username: alice, see https://example.com/help") == []
    assert kinds(f"the key {key} alone") == []
    assert kinds("Username: alice, password: hunter2222") == ["account", "assign"]
    assert kinds(f"use {key} at https://example.com/api") == ["random", "endpoint"]
    assert kinds(f"Username: alice {'far away ' * 60} password: hunter2222") == ["assign"]
