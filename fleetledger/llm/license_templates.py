"""Public license notices: short statements and the opening or full text of common licenses."""

GNU = [
    ("GPL-1.0", "General Public License", "1"),
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
    ("LGPL-2.0", "Library General Public License", "2"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
]
LIBRARY = {"Library General Public License", "Lesser General Public License"}
GNU_NOTICE = """
This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU
{name} as published by the Free Software Foundation, either version {version} of the License,
or (at your option) any later version. This {work} is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A
PARTICULAR PURPOSE. See the GNU {name} for more details."""

GNU_ONLY_NOTICE = """
This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU
{name} version {version} as published by the Free Software Foundation. This {work} is distributed in the
hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details."""

CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CC_EDITIONS = {"3.0": "3.0 Unported", "4.0": "4.0 International"}

LICENSE_TEMPLATES = {
    "Apache-2.0 (statement)": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0": """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and limitations under the License.""",
    "BSD (conditions)": """
Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. Redistributions in binary form must
reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution.""",
    **{f"CC-{code}-{version} (statement)": f"This work is licensed under a Creative Commons {name} {edition} License."
       for code, name in CREATIVE_COMMONS.items() for version, edition in CC_EDITIONS.items()},
    **{f"CC-{code}-{version} (short)": f"Licensed under CC {code} {version}." for code in CREATIVE_COMMONS for version in CC_EDITIONS},
    "CC0-1.0": """
To the extent possible under law, the author has waived all copyright and related or neighboring rights
to this work.""",
    "CC0-1.0 (statement)": "This work is dedicated to the public domain under CC0 1.0 Universal.",
    **{f"{code} (statement)": f"This work is licensed under the GNU {name}, version {version}." for code, name, version in GNU},
    **{f"{code}-or-later": GNU_NOTICE.format(name=name, version=version, work="library" if name in LIBRARY else "program")
       for code, name, version in GNU},
    **{f"{code}-only": GNU_ONLY_NOTICE.format(name=name, version=version, work="library" if name in LIBRARY else "program")
       for code, name, version in GNU},
    "ISC": """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "MIT (released)": "Released under the MIT License.",
    "MIT (statement)": "Licensed under the MIT License.",
    "BSD-3-Clause (statement)": "Licensed under the BSD 3-Clause License.",
    "BSD-2-Clause (statement)": "Licensed under the BSD 2-Clause License.",
    "OFL-1.1 (statement)": "This Font Software is licensed under the SIL Open Font License, Version 1.1.",
    "OFL-1.1 (short)": "Licensed under the SIL Open Font License, Version 1.1.",
    "MIT": """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions: The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.""",
    "MPL-2.0": """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    "EPL-2.0": """
This program and the accompanying materials are made available under the terms of the Eclipse Public
License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/""",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0.",
    "Unlicense": """
This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any means.""",
}
