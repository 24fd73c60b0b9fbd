"""Reference wikitext-to-text conversion using plain loops over characters and lines."""

import re

WHITESPACE = " \t\n\x0b\f\r"
LINE_BREAK_TAG = re.compile(r"<br([\s/][^<>]*)?>", re.I | re.A)
TAG = re.compile(r"</?[A-Za-z][^<>]*>")
REDIRECT = re.compile(r"\s*#redirect\s*:?\s*\[\[([^\[\]]+)\]\]", re.I | re.A)
EXTERNAL_LINK = re.compile(r"\[(?:https?:|ftp:)?//[^\[\]\n]*\]")
EXTENSION_OPEN_TAG = re.compile(
    r"<(ref|references|math|gallery|nowiki)(\s[^<>]*)?/?>", re.I | re.A
)


def tidy(line):
    return re.sub(r"\s+", " ", line, flags=re.A).strip(" ")


def strip_comments(text):
    return re.sub(r"<!--.*?-->", "", text, flags=re.S)


def is_illegal(char):
    code = ord(char)
    return (
        (code < 32 and char not in "\t\n\r")
        or code in (0x7F, 0xFFFE, 0xFFFF)
        or 0xFDD0 <= code <= 0xFDEF
    )


def strip_hidden(text):
    text, segments, pos = strip_comments(text), [], 0
    while open_tag := EXTENSION_OPEN_TAG.search(text, pos):
        is_self_closing = open_tag[0].endswith("/>")
        close_tag = (
            open_tag
            if is_self_closing
            else re.compile(rf"</{open_tag[1]}\s*>", re.I | re.A).search(
                text, open_tag.end()
            )
        )
        segments.append(text[pos : open_tag.start() if close_tag else open_tag.end()])
        pos = (close_tag or open_tag).end()
    text = re.sub(r"__[A-Z]+__", "", "".join(segments) + text[pos:])
    return "".join(char for char in text if not is_illegal(char))


def replace_spans(text, open_delimiter, close_delimiter, replacement):
    open_braces, spans = [], []
    for pos, char in enumerate(text):
        if char == "{":
            open_braces.append(pos)
        elif char == "}" and open_braces:
            start = open_braces.pop()
            if text.startswith(open_delimiter, start, pos + 1) and text.endswith(
                close_delimiter, start, pos + 1
            ):
                spans.append((start, pos + 1))
    segments, cursor = [], 0
    for start, end in sorted(spans):
        if start >= cursor:
            segments.append(text[cursor:start])
            cursor = end
    return replacement.join([*segments, text[cursor:]]), len(segments)


def strip_templates(text):
    return replace_spans(text, "{{", "}}", "")


def strip_inline(text):
    return re.sub(
        "'{2,5}",
        "",
        TAG.sub(lambda tag: "<br>" if LINE_BREAK_TAG.fullmatch(tag[0]) else "", text),
    )


def mask_blocks(text):
    if redirect := REDIRECT.match(text):
        text = "<WtRedirect />" + text[redirect.end() :]
    lines, in_list = [], False
    for line in replace_spans(text, "{|", "|}", "<WtTable />")[0].split("\n"):
        is_item = line.startswith((":", ";"))
        if not (is_item and in_list):
            lines.append("<WtDefinitionList />" if is_item else line)
        in_list = is_item
    return "\n".join(lines)


def render_internal(text):
    stack = [[]]
    for token in re.split(r"(\[\[|\]\])", text):
        if token == "[[":
            stack.append([])
        elif token == "]]" and len(stack) > 1:
            content = "".join(stack.pop())
            if not re.match(
                r" *(file|image|category|:category) *:", content, re.I | re.A
            ):
                stack[-1].append(content.split("|", 1)[-1])
        else:
            stack[-1].append(token)
    return "[[".join("".join(level) for level in stack)


def render_links(text):
    link_numbers = iter(range(1, len(text) + 1))
    return EXTERNAL_LINK.sub(lambda _: f"[{next(link_numbers)}]", render_internal(text))


def heading(line):
    line = line.rstrip(WHITESPACE)
    for level in range(6, 0, -1):
        if (
            len(line) > 2 * level
            and line.startswith("=" * level)
            and line.endswith("=" * level)
        ):
            return level, line[level:-level].strip(WHITESPACE)
    return None


def outline_number(levels):
    number = ""
    for depth in range(2, levels[-1] + 1):
        count = 0
        for level in levels:
            count = 0 if level < depth else count + (level == depth)
        number += f"{max(count, 1)}."
    return number


def decode(text, glyphs):
    def decode_entity(match):
        if match[3]:
            return glyphs.get(match[3], match[0])
        code = int(match[1]) if match[1] else int(match[2], 16)
        return (
            chr(code)
            if 0 < code <= 0x10FFFF and not 0xD800 <= code <= 0xDFFF
            else match[0]
        )

    return re.sub(
        r"&(?:#([0-9]+)|#[xX]([0-9A-Fa-f]+)|([A-Za-z][A-Za-z0-9]*));",
        decode_entity,
        text,
    )


def wrap(text, width=80):
    lines = []
    for line in text.split("\n"):
        lines.append("")
        for word in re.findall(r"\S+", line, re.A):
            if lines[-1] and len(lines[-1]) + 1 + len(word) >= width:
                lines.append(word)
            else:
                lines[-1] += f" {word}" if lines[-1] else word
    return "\n".join(lines)


def blocks(text):
    parsed_blocks, levels = [("blank", [])], []
    for line in text.split("\n"):
        if parsed_heading := heading(line):
            levels.append(parsed_heading[0])
            parsed_blocks.append(
                ("heading", [f"{outline_number(levels)} {parsed_heading[1]}"])
            )
        elif line.startswith("----"):
            parsed_blocks += [("rule", ["-" * 80]), ("paragraph", [line.lstrip("-")])]
        else:
            block_type = (
                "list"
                if line.startswith(("*", "#"))
                else "paragraph" if line.strip(WHITESPACE) else "blank"
            )
            if parsed_blocks[-1][0] != block_type:
                parsed_blocks.append((block_type, []))
            parsed_blocks[-1][1].append(
                line.lstrip("*#:;") if block_type == "list" else line
            )
    return parsed_blocks


def layout(text, format_heading=str, format_body=str):
    rendered_blocks = []
    for block_type, lines in blocks(text):
        if block_type == "heading":
            if title := format_heading(tidy(LINE_BREAK_TAG.sub(" ", lines[0]))):
                rendered_blocks.append(title + "\n" + "-" * len(title))
            continue
        logical_lines = [" ".join(lines)] if block_type == "paragraph" else lines
        output_lines = [
            tidy(part)
            for line in logical_lines
            for part in LINE_BREAK_TAG.sub("\n", line).split("\n")
        ]
        if any(output_lines):
            rendered_blocks.append(format_body("\n".join(filter(None, output_lines))))
    return "\n\n".join(rendered_blocks)


def extract_visible_text(text):
    return mask_blocks(strip_inline(strip_templates(strip_hidden(text))[0]))


def plain_text(text, glyphs, wrapped=False):
    def decode_entities(part):
        return decode(part, glyphs)

    return layout(
        render_links(extract_visible_text(text)),
        decode_entities,
        (lambda body: wrap(decode_entities(body))) if wrapped else decode_entities,
    )


def html_text(html, glyphs):
    text = decode(TAG.sub("", LINE_BREAK_TAG.sub("\n", strip_comments(html))), glyphs)
    return "\n".join(filter(None, map(tidy, text.split("\n"))))


def normal_title(name):
    name = tidy(name.replace("_", " "))
    return name[0].upper() + name[1:] if re.match("[a-z]", name) else name


def categories(text):
    links = re.findall(
        r"\[\[ *category *:([^\[\]|]*)(?:\|[^\[\]]*)?\]\]",
        strip_comments(text),
        re.I | re.A,
    )
    return {normal_title(name) for name in links} - {""}
