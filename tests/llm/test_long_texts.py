"""Long texts of one kind take seconds, standard notices get their own labels, and weights of 0 lose no budget."""

from __future__ import annotations

import random
import re
import time

import pytest

from salescope.llm import pii
from salescope.llm.licenses import default_rules, scan_text
from salescope.llm.mixing import plan_mixture
from tests.llm.conftest import prose

# Addresses, numbers and data made up for the test.
LONG = {
    "licences": "Licensed under the Apache License, Version 2.0. MIT License. " * 50_000,
    "digits": "7" * 3_000_000,
    "unbroken": "@" + "Qk3_" * 750_000,
    "list": "".join(f"u{i}@example.org 10.0.{i % 250}.7 0170 {1_000_000 + i}\n" for i in range(25_000)),
}


@pytest.mark.parametrize("kind", LONG)
def test_time_grows_with_the_length(kind):
    judge, rules = pii.fit_judge(), tuple(default_rules())
    scan_text("warm mit license", rules)
    start = time.process_time()
    exact, added = pii.find_spans(LONG[kind], *judge)
    _, labels = scan_text(LONG[kind], rules)
    assert time.process_time() - start < 60
    assert len(exact) == (50_000 if kind == "list" else 0) and len(labels) >= (100_000 if kind == "licences" else 0)


def test_exact_rules_equal_their_plain_patterns():
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    draw = random.Random(6)
    for _ in range(30_000):
        text = "".join(draw.choice(["a", "b-", ".", "@", "@", "1", "25", "4111111111111111", "+", " ", "(", "é", ".c"]) for _ in range(draw.randint(1, 16)))
        expected = [(kind, m.start(), m.end()) for kind, pattern in plain.items() for m in re.finditer(pattern, text) if kind == "email" or pii._holds(kind, m[0])]
        assert pii.exact_spans(text) == expected, text


GNU = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} General Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
BSD = """Copyright (c) 2020, The Authors. All rights reserved. Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. {}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "AS IS"."""


@pytest.mark.parametrize("notice, labels", [
    (GNU.format("Lesser", "2.1"), {"gpl", "lgpl-2.1"}), (GNU.format("Lesser", "3"), {"gpl", "lgpl-3.0"}), (GNU.format("Affero", "3"), {"gpl", "agpl-3.0"}),
    (GNU.format("", "2"), {"gpl", "gpl-2.0"}), (BSD.format(""), {"bsd-2-clause"}),
    (BSD.format("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products. "), {"bsd-3-clause"}),
    ("All rights reserved.", {"proprietary"}), ("All rights reserved. Redistribution and use in source and binary forms is free.", {"bsd"}),
])
def test_standard_notices(notice, labels):
    assert {d.rule.label for d in scan_text(notice, tuple(default_rules()))[1]} == labels


@pytest.mark.parametrize("seed", range(3))
def test_budgets_equal_a_plain_division(spark, seed):
    draw = random.Random(seed)
    docs = [(i, prose(i, draw.randint(5, 90)), draw.choice("xyz"), draw.choice("abcdef")) for i in range(120)]
    names = {"domain": "mn", "lang": "xyz", "source": "abcdef"}
    weights = {level: {name: float(draw.choice([0, 0, 1, 2, 5] if level != "domain" else [1, 3])) for name in own} for level, own in names.items()}
    domains, tokens = {source: draw.choice("mn") for source in "abcdef"}, {}
    for _, text, lang, source in docs:
        leaf = (domains[source], lang, source)
        tokens[leaf] = tokens.get(leaf, 0) + -(-len(text) // 4)

    def most(node):
        return sum(2 * n for leaf, n in tokens.items() if leaf[: len(node)] == node and all(weights[level][name] > 0 for level, name in zip(names, leaf)))

    def share(node, budget):
        if len(node) == 3:
            return {node: budget}
        children = {leaf[: len(node) + 1] for leaf in tokens if leaf[: len(node)] == node}
        weight, found, full = {child: weights[list(names)[len(node)]][child[-1]] for child in children}, {}, set()
        while True:  # fill children up one after another until the rest fits
            left = budget - sum(most(child) for child in full)
            total = sum(weight[child] for child in children - full)
            part = {child: left * weight[child] / total if total else 0.0 for child in children - full}
            over = {child for child, own in part.items() if own >= most(child)}
            if not over:
                break
            full |= over
        for child in children:
            found |= share(child, most(child) if child in full else part[child])
        return found

    expected = share((), min(0.7 * sum(tokens.values()), most(())))
    plan = plan_mixture(spark.createDataFrame(docs, "doc_id bigint, text string, lang string, source string"), weights, domains, share=0.7, max_epochs=2)
    assert {(row.domain, row.lang, row.source): row.budget for row in plan.collect()} == {leaf: pytest.approx(budget, abs=1.01) for leaf, budget in expected.items()}
