"""Licence notice texts and templates."""

# Common licence statements, with a placeholder for the licence name.
_STATEMENT_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "Distributed under the terms of {}.",
    "Text is available under {}.",
    "Use of this source code is governed by {}.",
)


def _build_notices(
    names: tuple[str, ...], spdx_id: str, *notices: str
) -> tuple[str, ...]:
    statements = (
        template.format(name) for name in names for template in _STATEMENT_TEMPLATES
    )
    return (*statements, f"SPDX-License-Identifier: {spdx_id}", *notices)


def _build_gnu_notices(name: str, short_name: str) -> tuple[str, ...]:
    notice = (
        "This program is free software: you can redistribute it and/or modify it under the terms of "
        f"the {name} as published by the Free Software Foundation"
    )
    return _build_notices((f"the {name}", f"the GNU {short_name}"), short_name, notice)


def _build_creative_commons_notices(*variants: tuple[str, str]) -> tuple[str, ...]:
    names = [
        name
        for code, terms in variants
        for name in (f"CC {code}", f"a Creative Commons {terms} License")
    ]
    return _build_notices(tuple(names), f"CC-{variants[0][0]}")


# The names, SPDX identifier and standard notices of each licence family.
NOTICES: dict[str, tuple[str, ...]] = {
    "MIT": _build_notices(
        ("the MIT License",),
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "Apache": _build_notices(
        ("the Apache License", "the Apache 2.0 License"),
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ),
    "BSD": _build_notices(
        ("the BSD 3-Clause License", "a BSD-style license"),
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    "GPL": _build_gnu_notices("GNU General Public License", "GPL"),
    "LGPL": _build_gnu_notices("GNU Lesser General Public License", "LGPL"),
    "AGPL": _build_gnu_notices("GNU Affero General Public License", "AGPL"),
    "MPL": _build_notices(
        ("the Mozilla Public License",),
        "MPL",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    "CC-BY": _build_creative_commons_notices(("BY", "Attribution")),
    "CC-BY-SA": _build_creative_commons_notices(("BY-SA", "Attribution-ShareAlike")),
    "CC-BY-ND": _build_creative_commons_notices(("BY-ND", "Attribution-NoDerivatives")),
    "CC-BY-NC": _build_creative_commons_notices(
        ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ),
    "public-domain": _build_notices(
        ("CC0", "the Unlicense"),
        "CC0",
        "This work has been dedicated to the public domain.",
        "This is free and unencumbered software released into the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ),
}

# Notices for licences outside the families above, with a placeholder for the licence name.
OTHER_NOTICES = _build_notices(
    ("the {} License", "the {} Public License", "a {} License Agreement"), "{}"
)

# Hard negatives: everyday uses of "license" that are not notices, with a placeholder for a profession or an object.
NON_NOTICE_TEMPLATES = (
    "applied for a {} license",
    "the {} license was revoked",
    "is a licensed {}",
    "without {} license",
)

# Boilerplate that can precede or follow a notice of any family without changing its meaning.
PREAMBLES = (
    "",
    "",
    "This software is",
    "Copyright (c) the authors.",
    "Copyright (c). All rights reserved.",
)
POSTSCRIPTS = (
    "",
    "",
    "version 2.0",
    "version 3 or later",
    "4.0 International",
    "See the LICENSE file for details.",
)
