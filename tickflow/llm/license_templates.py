"""Names and standard notices of common licences, written in the `templates` markup syntax."""

# Licence families and their identifying phrases.
BASE_PHRASES = (
    ("gpl", "GNU General Public License"),
    ("apache", "Apache License"),
    ("cc-by", "CC BY"),
    ("mit", "MIT License"),
)

_GNU_LICENSES = (
    ("gpl", "", 2),
    ("gpl", "", 3),
    ("lgpl", "Lesser", 3),
    ("agpl", "Affero", 3),
)
_GNU_GRANT = (
    "is free software; you can redistribute it and/or modify it under the terms of "
    "the GNU {} General Public License as published by the Free Software Foundation, [either] "
    "version {} [of the License] [, or (at your option) any later version]"
)
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: <bullet:0-1> Redistributions of "
    "source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. <bullet:0-1> Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or "
    "other materials provided with the distribution. "
)
_CREATIVE_COMMONS = {
    "": "",
    "-sa": "ShareAlike",
    "-nd": "{NoDerivatives|NoDerivs}",
    "-nc": "NonCommercial",
    "-nc-sa": "NonCommercial ShareAlike",
    "-nc-nd": "NonCommercial {NoDerivatives|NoDerivs}",
}

# Standard notice text for specific licences, labelled by SPDX identifier where one exists.
NOTICE_TEMPLATES = (
    *(
        (f"{label}-{version}.0", template)
        for label, variant, version in _GNU_LICENSES
        for template in (
            _GNU_GRANT.format(variant, version),
            f"GNU {variant} General Public License [{label}] {{version {version}|v{version}}}",
        )
    ),
    *(
        (
            f"cc-by{suffix}-{version}.0",
            f"{{CC BY{suffix}|Creative Commons Attribution {name}}} {version}.0",
        )
        for suffix, name in _CREATIVE_COMMONS.items()
        for version in "34"
    ),
    ("cc0-1.0", "CC0 1.0 [Universal]"),
    ("apache-2.0", "Apache License, {Version 2.0|v2.0|2.0}"),
    ("mpl-2.0", "Mozilla Public License, {v. 2.0|Version 2.0|v2.0|2.0}"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of "
        "<software:1-12> to deal in the {Software|Materials} without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, "
        "sublicense, and/or sell copies",
    ),
    (
        "isc",
        "Permission to use, copy, modify, {and/or|and} distribute this software for any purpose "
        "with or without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
    ),
    ("bsd-2-clause", _BSD_GRANT + "This software is provided [by <holder:1-12>] as is"),
    (
        "bsd-3-clause",
        _BSD_GRANT
        + "<bullet:0-1> Neither the name of <holder:1-12> nor the names of its "
        "contributors may be used to endorse or promote products derived from this software",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    ("all-rights-reserved", "All rights reserved"),
)
