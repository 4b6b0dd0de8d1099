"""Extract assignments from source code and config files, with constant propagation."""

import re
from dataclasses import dataclass, field

_NAME_PATTERN = r"[A-Za-z_][\w.-]*+"
_ASSIGN_OPERATOR_PATTERN = r"""["']?[ \t]*+[:=][ \t]*+"""
_TARGET_RE = re.compile(
    rf"""
    <(?P<tag>{_NAME_PATTERN})>(?=[^<>\n]++</(?P=tag)>)                   # <name>value</name>
    | (?<![\w.-])--(?P<flag>{_NAME_PATTERN})=                            # --name=value
    | (?<!\w)(?:
        (?i:name|key){_ASSIGN_OPERATOR_PATTERN}["']?(?P<entry>{_NAME_PATTERN})["']?           # key="name" value="value"
        [\s,]++["']?(?i:value){_ASSIGN_OPERATOR_PATTERN}
      | (?i:add|define|get|put|set)\w*+\(\s*+                    # put("name", value)
        ["'](?P<argument>{_NAME_PATTERN})["'][ \t]*+,\s*+
      | (?i:set|with)(?P<setter>[A-Z_]\w*+)\(\s*+                # setName(value)
      | ENV[ \t]++(?P<variable>{_NAME_PATTERN})[ \t]++(?![:=])           # ENV name value
      | (?<!\.)(?<![\w.-]-)(?P<name>{_NAME_PATTERN})["']?\]?[ \t]*+      # name, "name", settings["name"]
        (?::[ \t]*+&?(?i:str|string|bytes|final)[ \t]*+(?==))?   # a declared type
        (?P<sign>:=|=>|\+=|=(?!=)|:(?![:/]))[ \t]*+
    )
    """,
    re.VERBOSE,
)
_TARGET_GROUPS = ("name", "tag", "flag", "entry", "variable", "argument", "setter")
# In call syntax, an unquoted token is always a variable, never a literal.
_CALL_GROUPS = ("argument", "setter")
_MULTILINE_VALUE_RE = re.compile(
    r"""
    [bfru]?(?P<quote>\"{3}|'{3}|`)\s*+(?P<string>(?:(?!(?P=quote))[\s\S])++)(?P=quote)
    | [|>][+-]?[ \t]*+\r?\n(?P<indent>[ \t]++)(?P<block>[^\n]++(?:\n(?P=indent)[^\n]++)*+)
    """,
    re.VERBOSE,
)
_TERM_RE = re.compile(
    r"""
    [bfru]?(?P<quote>\"{3}|'{3}|["'`])(?P<string>(?:\\.|(?!(?P=quote))[^\\\n])*+)(?P=quote)
    | (?P<bare>(?:\$\{\w++\}|[^\s"'`,;&<>()\[\]{}])++)(?P<call>[(\[])?
    """,
    re.VERBOSE,
)
_CONCAT_OPERATOR_RE = re.compile(r"[ \t]*+(?:\+|\.(?=\s)|\|\|)\s*+")
_VARIABLE_RE = re.compile(r"\$\{?\w+\}?")
_INTERPOLATION_RE = re.compile(r"[$#]?\{(?P<braced>\w++)\}|\$(?P<plain>\w++)")
_URL_PASSWORD_RE = re.compile(r"""://[^\s:/@"']*+:([^\s/@"']++)@""")


@dataclass
class Binding:
    """A name and its assigned value: literal spans plus references to earlier bindings."""

    name: str
    literals: list[tuple[int, int, bool]] = field(default_factory=list)
    sources: list["Binding"] = field(default_factory=list)
    length: int = 0

    def add_literal(self, start: int, end: int, quoted: bool) -> None:
        if start < end:
            self.literals.append((start, end, quoted))
            self._grow(end - start)

    def add_source(self, source: "Binding") -> None:
        self.sources.append(source)
        self._grow(source.length)

    def _grow(self, length: int) -> None:
        self.length = min(self.length + length, 2**31 - 1)


def parse_bindings(text: str) -> list[Binding]:
    """Return all assignments in `text` in order, followed by any passwords embedded in URLs.

    A value is a single term, a `+` concatenation, a multiline string or an indented block. A
    reference to an earlier name resolves to its latest value, whether bare or interpolated as
    `$name`, `${name}` or `{name}`. Calls and subscripts are skipped because they are not constants.
    A multiline value may be an embedded file, so it is also scanned for assignments.
    """
    lexer = _Lexer(text)
    bindings = []
    position = 0
    multiline_end = 0
    while target := _TARGET_RE.search(text, position):
        target_group = next(group for group in _TARGET_GROUPS if target[group])
        binding = Binding(target[target_group])
        position = target.end()
        if target["sign"] == "+=" and binding.name in lexer.scope:
            binding.add_source(lexer.scope[binding.name])
        multiline = position >= multiline_end and _MULTILINE_VALUE_RE.match(
            text, position
        )
        if multiline and "\n" in multiline[0]:
            value_group = "string" if multiline["quote"] else "block"
            multiline_end = multiline.end()
            start = multiline.start(value_group)
            lexer.add_text(
                binding,
                start,
                start + len(multiline[value_group].rstrip()),
                quoted=True,
            )
        elif not (target["sign"] == ":" and _starts_assignment(text, position)):
            position = lexer.add_terms(
                binding, position, bare_literals=target_group not in _CALL_GROUPS
            )
        if target_group not in _CALL_GROUPS:
            lexer.scope[binding.name] = binding
        bindings.append(binding)
    for url_match in _URL_PASSWORD_RE.finditer(text):
        bindings.append(Binding("password"))
        lexer.add_text(bindings[-1], *url_match.span(1), quoted=True)
    return bindings


@dataclass
class _Lexer:
    """Lexer for assigned values. `scope` maps each name to its latest binding."""

    text: str
    scope: dict[str, Binding] = field(default_factory=dict)

    def add_terms(self, binding: Binding, position: int, bare_literals: bool) -> int:
        """Add the terms starting at `position` to `binding`; return the offset to resume from."""
        while term := _TERM_RE.match(self.text, position):
            if term["call"]:
                # The call may contain its own name-value pair, as in `getenv("name", "default")`.
                return term.end("bare") - len(re.split(r"\W", term["bare"])[-1])
            if term["quote"]:
                self.add_text(binding, *term.span("string"), quoted=True)
            elif term["bare"] in self.scope:
                binding.add_source(self.scope[term["bare"]])
            elif bare_literals or _VARIABLE_RE.fullmatch(term["bare"]):
                self.add_text(binding, *term.span("bare"), quoted=False)
            concat_match = _CONCAT_OPERATOR_RE.match(self.text, term.end())
            if not concat_match:
                return term.end()
            position = concat_match.end()
        return position

    def add_text(self, binding: Binding, start: int, end: int, quoted: bool) -> None:
        """Add a text span to `binding` as literals, resolving interpolated names that are in scope."""
        for reference in _INTERPOLATION_RE.finditer(self.text, start, end):
            if source := self.scope.get(reference["braced"] or reference["plain"]):
                binding.add_literal(start, reference.start(), quoted)
                binding.add_source(source)
                start = reference.end()
        if not _VARIABLE_RE.fullmatch(self.text, start, end):
            binding.add_literal(start, end, quoted)


def _starts_assignment(text: str, position: int) -> bool:
    """Check whether another assignment follows a colon, as in `Example: key = "value"`."""
    target = _TARGET_RE.match(text, position)
    return bool(target and target["sign"] != ":" and _TERM_RE.match(text, target.end()))
