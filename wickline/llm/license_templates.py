"""Templates for license statements. Square brackets mark key phrases, which must match verbatim."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A license text and the ``label`` assigned to its matches.

    A mention only names a license family, and is reported even inside another match. A tag starts an SPDX license
    expression. An operand matches only shortly after a tag or another operand.
    """

    label: str
    text: str
    is_mention: bool = False
    is_tag: bool = False
    is_operand: bool = False


MENTION_TEMPLATES = (
    LicenseTemplate("gpl", "[GNU General Public License]", is_mention=True),
    LicenseTemplate("apache", "[Apache License]", is_mention=True),
    LicenseTemplate("cc-by", "[CC BY]", is_mention=True),
    LicenseTemplate("mit", "[MIT License]", is_mention=True),
)

# Maps each GNU license label to the qualifier before "General Public License" and its versions.
_GNU_LICENSES = {
    "gpl": ("", ("2", "3")),
    "lgpl": ("Lesser", ("2.1", "3")),
    "agpl": ("Affero", ("3",)),
}
# Creative Commons conditions beyond attribution, their valid combinations, and the license versions.
_CC_CONDITIONS = {"nc": "NonCommercial", "nd": "NoDerivatives", "sa": "ShareAlike"}
_CC_COMBINATIONS = ((), ("sa",), ("nd",), ("nc",), ("nc", "sa"), ("nc", "nd"))
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

_BSD_TEXT = (
    "[Redistribution and use in source and binary forms], with or without modification, are permitted provided that "
    "the following conditions are met: [Redistributions of source code must retain] the above copyright notice, this "
    "list of conditions and the following disclaimer. [Redistributions in binary form must reproduce] the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)

# Grants and standard notices of common licenses, with labels based on their SPDX identifiers.
_NOTICE_TEMPLATES = (
    LicenseTemplate("all-rights-reserved", "[All rights reserved]"),
    LicenseTemplate("apache-2.0", "[Apache License, Version 2.0]"),
    LicenseTemplate("apache-2.0", "[Apache License 2.0]"),
    LicenseTemplate(
        "apache-2.0",
        "Licensed under the [Apache License, Version 2.0] (the License); you may not use this file except in "
        "[compliance with the License]. You may obtain a copy of the License at",
    ),
    *(
        LicenseTemplate(f"bsd-{count}-clause", f"[BSD {count}-Clause] [License]")
        for count in (2, 3)
    ),
    *(
        LicenseTemplate(f"bsd-{count}-clause", f"[{count}-Clause BSD License]")
        for count in (2, 3)
    ),
    LicenseTemplate("bsd-2-clause", _BSD_TEXT),
    LicenseTemplate(
        "bsd-3-clause",
        f"{_BSD_TEXT} Neither the name of the copyright holder nor the names of its contributors may be used to [endorse "
        "or promote products] derived from this software without specific prior written permission.",
    ),
    LicenseTemplate(
        "bsl-1.0", "Distributed under the [Boost Software License, Version 1.0]"
    ),
    LicenseTemplate("cc0-1.0", "[CC0 1.0]"),
    LicenseTemplate(
        "epl-2.0",
        "made available under the terms of the [Eclipse Public License] [2.0]",
    ),
    LicenseTemplate(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose [with or without fee is "
        "hereby granted], provided that the above copyright notice and this permission notice [appear in all copies].",
    ),
    LicenseTemplate(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to [deal in the Software without restriction], including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
    ),
    LicenseTemplate("mit-0", "[MIT No Attribution]"),
    *(
        LicenseTemplate("mpl-2.0", f"[Mozilla Public License {version}]")
        for version in ("2.0", "v. 2.0", "Version 2.0")
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
    ),
    LicenseTemplate(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain].",
    ),
)


def _build_gnu_notices() -> list[LicenseTemplate]:
    notices = [
        LicenseTemplate(
            family, f"[GNU {_GNU_LICENSES[family][0]} General Public License]"
        )
        for family in ("lgpl", "agpl")
    ]
    for family, (qualifier, versions) in _GNU_LICENSES.items():
        for version in versions:
            label, name = (
                f"{family}-{float(version)}",
                f"GNU {qualifier} General Public License",
            )
            header = (
                "This program is free software: you can [redistribute it and/or modify it] under the terms of the "
                f"[{name}] as published by the Free Software Foundation, either [version {version} of the License]"
            )
            variants = (header, f"[{name}, version {version}]", f"[{name} v{version}]")
            notices += [LicenseTemplate(label, text) for text in variants]
    return notices


def _build_creative_commons_notices() -> list[LicenseTemplate]:
    notices = []
    for conditions in _CC_COMBINATIONS:
        for version in _CC_VERSIONS:
            label = "-".join(("cc-by", *conditions, version))
            name = " ".join(
                (
                    "Creative Commons Attribution",
                    *map(_CC_CONDITIONS.get, conditions),
                    version,
                )
            )
            variants = dict.fromkeys(
                (label, name, name.replace("NoDerivatives", "NoDerivs"))
            )
            notices += [LicenseTemplate(label, f"[{text}]") for text in variants]
    return notices


def _with_identifier_templates(notices: list[LicenseTemplate]) -> list[LicenseTemplate]:
    labels = sorted({notice.label for notice in notices} - {"all-rights-reserved"})
    tags = [
        LicenseTemplate(label, f"[SPDX-License-Identifier: {label}]", is_tag=True)
        for label in labels
    ]
    tags.append(LicenseTemplate("unlisted", "[SPDX-License-Identifier:]", is_tag=True))
    operands = [
        LicenseTemplate(label, f"[{operator} {label}]", is_operand=True)
        for label in labels
        for operator in ("AND", "OR")
    ]
    return notices + tags + operands


TEMPLATES = (
    *MENTION_TEMPLATES,
    *_with_identifier_templates(
        [*_NOTICE_TEMPLATES, *_build_gnu_notices(), *_build_creative_commons_notices()]
    ),
)
