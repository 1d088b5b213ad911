"""Standard notices and grant paragraphs of widely used licenses, labelled with their SPDX identifiers."""

from typing import NamedTuple

# Ordered from least to most restrictive.
TERMS = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "reserved",
)


class LicenseTemplate(NamedTuple):
    """One variant of a license's notice text, with the license's category from ``TERMS``."""

    license: str
    terms: str
    text: str


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""
MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at"""
UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""
GNU = """is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public License
as published by the Free Software Foundation, either version {version} of the License"""

# SPDX identifier, name and version of the GNU licenses.
GNU_LICENSES = (
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
)
# Code, name and terms of the Creative Commons licenses.
CREATIVE_COMMONS_LICENSES = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "no_derivatives"),
    ("BY-NC", "Attribution-NonCommercial", "non_commercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non_commercial"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "non_commercial"),
)

TEMPLATES = (
    LicenseTemplate("CC0-1.0", "public_domain", "CC0 1.0 Universal"),
    LicenseTemplate("Unlicense", "public_domain", UNLICENSE),
    LicenseTemplate("MIT", "permissive", MIT),
    *(
        LicenseTemplate("MIT", "permissive", f"{verb} under the MIT License")
        for verb in ("Licensed", "Released", "Distributed")
    ),
    LicenseTemplate("ISC", "permissive", ISC),
    LicenseTemplate("BSD-2-Clause", "permissive", BSD),
    LicenseTemplate("BSD-3-Clause", "permissive", f"{BSD} {BSD_THIRD_CLAUSE}"),
    LicenseTemplate("Apache-2.0", "permissive", APACHE),
    LicenseTemplate(
        "Apache-2.0", "permissive", "Licensed under the Apache License, Version 2.0"
    ),
    LicenseTemplate("MPL-2.0", "copyleft", MOZILLA),
    *(
        LicenseTemplate(spdx_id, "copyleft", text.format(name=name, version=version))
        for spdx_id, name, version in GNU_LICENSES
        for text in (
            GNU,
            "Licensed under the GNU {name} Public License, version {version}",
        )
    ),
    *(
        LicenseTemplate(f"CC-{code}-{version}", terms, text)
        for code, name, terms in CREATIVE_COMMONS_LICENSES
        for version in ("3.0", "4.0")
        for text in (f"under CC {code} {version}", f"Creative Commons {name} {version}")
    ),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "reserved", "All rights reserved"
    ),
)
