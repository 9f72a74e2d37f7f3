"""Templates for public licenses and license notices, in ``licenses.LicenseTemplate`` markup."""

# Literal phrases for which every occurrence is counted.
BASE_PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)

_BSD_TEMPLATE = """
    Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met: [1.] Redistributions of source code
    must retain the above copyright notice, this list of conditions and the following disclaimer.
    [2.] Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution. {endorsement} This software is provided by <holder 1..12> "as is" and
    any [express|expressed] or implied warranties, including, but not limited to, the implied
    warranties of merchantability and fitness for a particular purpose are disclaimed.
"""
_NO_ENDORSEMENT_CLAUSE = """
    [3.] Neither the name of <holder 1..12> nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.
"""
_CREATIVE_COMMONS = {
    "sa": "(ShareAlike|Share Alike)",
    "nd": "(NoDerivatives|NoDerivs)",
    "nc": "(NonCommercial|Non-Commercial)",
    "nc-sa": "(NonCommercial|Non-Commercial) (ShareAlike|Share Alike)",
    "nc-nd": "(NonCommercial|Non-Commercial) (NoDerivatives|NoDerivs)",
}
_LICENSED_UNDER_PREFIX = (
    "(licensed|released|distributed|available|published) under [the terms of] [the|a]"
)

TEMPLATES = (
    ("mit", f"{_LICENSED_UNDER_PREFIX} MIT (License|Licence)"),
    (
        "mit",
        """
        Permission is hereby granted, free of charge, to any person obtaining a copy of
        <work 1..12> to deal in the (Software|Materials) without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
        and/or sell copies of the (Software|Materials), and to permit persons to whom the
        (Software is|Materials are) furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice [including the next paragraph]
        shall be included in all copies or substantial portions of the (Software|Materials).
        """,
    ),
    (
        "apache-2.0",
        f"{_LICENSED_UNDER_PREFIX} Apache [Software] [License] [Version] 2.0",
    ),
    ("bsd-2-clause", _BSD_TEMPLATE.format(endorsement="")),
    ("bsd-3-clause", _BSD_TEMPLATE.format(endorsement=_NO_ENDORSEMENT_CLAUSE)),
    (
        "isc",
        """
        Permission to use, copy, modify, and[/or] distribute <work 1..6> for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.
        """,
    ),
    *(
        (
            f"{name}-{version}",
            f"""
            GNU {variant} General Public License [as published by the Free Software Foundation]
            [either] (version|v) {version.replace(".0", " [0]")}
            """,
        )
        for name, variant, version in (
            ("gpl", "", "2.0"),
            ("gpl", "", "3.0"),
            ("lgpl", "Lesser", "2.1"),
            ("lgpl", "Lesser", "3.0"),
            ("agpl", "Affero", "3.0"),
        )
    ),
    (
        "mpl-2.0",
        "(subject to|under) [the terms of] the Mozilla Public License [version|v.] 2.0",
    ),
    ("unlicense", "free and unencumbered <work 1..3> released into the public domain"),
    ("cc0", f"({_LICENSED_UNDER_PREFIX} CC0|CC0 1.0 Universal)"),
    ("cc-by", "Creative Commons Attribution"),
    *(
        (
            f"cc-by-{suffix}",
            f"(CC BY {suffix}|Creative Commons Attribution {full_name})",
        )
        for suffix, full_name in _CREATIVE_COMMONS.items()
    ),
)
