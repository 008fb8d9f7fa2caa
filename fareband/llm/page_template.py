"""Model a host's page template as nested token equivalence classes and use it to extract a page's content."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from fareband.llm.markup import HEADINGS, Block, Element, Page

# Tags that hold text fragments and never contain a whole article.
_FRAGMENT_TAGS = HEADINGS | set(
    "address blockquote caption dd details dl dt figure header li ol p pre th thead ul".split()
)
_RECORD_TAGS = frozenset("article div li".split())
# A container with more than this fraction of its parent's text can replace the parent without any other signal.
_DOMINANT_SHARE = 0.6
# Text below this fraction of the surrounding text is neither an article nor part of an adjacent one.
_MINOR_SHARE = 0.1


class Slot(NamedTuple):
    """The gap after the token at index ``gap`` of a class, which holds page-specific data."""

    class_id: int
    gap: int


class Template:
    """Equivalence classes, each with ``class_id``, ``n_pages``, ``repeats``, ``tokens`` and their ``sizes``."""

    def __init__(self, classes: Iterable[Mapping] | None):
        self.classes = {eq_class["class_id"]: eq_class for eq_class in classes or ()}
        self.places, self.sizes = {}, {}
        for class_id, eq_class in self.classes.items():
            self.places.update(
                (token, Slot(class_id, index))
                for index, token in enumerate(eq_class["tokens"])
            )
            self.sizes.update(zip(eq_class["tokens"], eq_class["sizes"]))

    def nest(self, tokens: Sequence[int]) -> tuple[dict[int, Slot | None], set[int]]:
        """Return the innermost slot of each non-template token, keyed by position, and the IDs of invalid classes.

        A class is valid if its tokens always appear complete and in order, within one gap of the enclosing class.
        When two classes cross, the one on fewer pages is marked invalid, or on a tie the one with fewer tokens.
        """
        slots, invalid_ids, stack = {}, set(), []
        for position, token in enumerate(tokens):
            token_slot = self.places.get(token)
            if token_slot and token_slot.gap and token_slot.class_id not in invalid_ids:
                expected = Slot(token_slot.class_id, token_slot.gap - 1)
                while (
                    stack
                    and stack[-1] != expected
                    and self._standing(stack[-1]) < self._standing(token_slot)
                ):
                    invalid_ids.add(stack.pop().class_id)
                if stack and stack[-1] == expected:
                    stack.pop()
                else:
                    invalid_ids.add(token_slot.class_id)
                    stack = [
                        slot for slot in stack if slot.class_id != token_slot.class_id
                    ]
            if not token_slot or token_slot.class_id in invalid_ids:
                slots[position] = stack[-1] if stack else None
            elif token_slot.gap + 1 < len(self.classes[token_slot.class_id]["tokens"]):
                stack.append(token_slot)
        return slots, invalid_ids | {slot.class_id for slot in stack}

    def class_of(self, token: int) -> int | None:
        return self.places[token].class_id if token in self.places else None

    def _standing(self, slot: Slot) -> tuple[int, int, int]:
        eq_class = self.classes[slot.class_id]
        return eq_class["n_pages"], len(eq_class["tokens"]), slot.class_id


def candidate_blocks(page: Page) -> list[Block]:
    """Return the blocks that the page's markup does not flag as boilerplate (menus, adverts, comments, etc.).

    Flags on elements that wrap the article describe the layout and are ignored. Within a header, only headings
    inside an article are kept.
    """
    titles = [element for element in page.elements if element.tag == "h1"]
    title_ancestors = _with_ancestors(titles)
    sizes = text_sizes(page, page.blocks)
    half_page_size = sizes[page.elements[0].role] / 2
    wrappers = _with_ancestors(
        element
        for element in page.elements
        if element.kind == "main"
        or (element in title_ancestors and element.kind == "article")
        or (
            element in title_ancestors
            and element.kind in ("div", "form")
            and sizes[element.role] > half_page_size
        )
    )
    excluded = _with_descendants(
        page, (e for e in page.elements if e.is_aside and e not in wrappers)
    )
    in_header = _with_descendants(
        page, (e for e in page.elements if e.kind == "header" and e not in wrappers)
    )
    in_content = _with_descendants(
        page, (e for e in page.elements if e.is_content and in_header)
    )
    excluded.update(
        element
        for element in in_header
        if element.tag not in HEADINGS or element not in in_content
    )
    return [block for block in page.blocks if block.element not in excluded]


def text_sizes(page: Page, blocks: Iterable[Block]) -> Counter:
    """Count the characters of the given blocks under each role's elements, excluding links."""
    element_sizes, role_sizes = Counter(), Counter()
    for block in blocks:
        element_sizes[block.element] += 0 if block.is_link else len(block.text)
    for element in reversed(page.elements):
        if size := element_sizes.get(element):
            element_sizes[element.parent] += size
            role_sizes[element.role] += size
    return role_sizes


def split_page(
    page: Page, template: Template
) -> tuple[list[Block], list[tuple[Slot | None, Block]]]:
    """Split a page into its article blocks and ``(slot, block)`` pairs for the remaining non-template blocks."""
    slots, _ = template.nest(page.tokens)
    candidates = candidate_blocks(page)
    body, data = page.elements[0], [
        block for block in candidates if block.position in slots
    ]
    sizes = text_sizes(page, data)
    static_sizes = text_sizes(page, (b for b in candidates if b.position not in slots))
    typical_sizes = sizes.copy()
    for role in template.sizes.keys() & (element.role for element in page.elements):
        typical_sizes[role] = max(template.sizes[role] - static_sizes[role], 0)
    if (
        not _find_title(data)
        and typical_sizes[body.role] <= _MINOR_SHARE * static_sizes[body.role]
    ):
        # Near-duplicate pages are versions of one article, so their shared text is content rather than template.
        data, sizes, typical_sizes = (
            candidates,
            sizes + static_sizes,
            sizes + static_sizes,
        )

    title = _find_title(data)
    in_article = _with_descendants(
        page, _Layout(page, template, typical_sizes, sizes, title).article_elements()
    )
    article = [
        b
        for b in data
        if b is title
        or (b.element in in_article and not (b.is_link and body in in_article))
    ]
    records = _with_descendants(page, _labelled_records(page, template))
    while (
        len(article) > 1
        and article[-1].element in records
        and article[title is not None].element not in records
    ):
        article.pop()
    selected = set(article)
    return article, [
        (slots[b.position], b)
        for b in page.blocks
        if b.position in slots and b not in selected
    ]


def _find_title(blocks: Iterable[Block]) -> Block | None:
    return next((block for block in blocks if block.element.tag == "h1"), None)


def _labelled_records(page: Page, template: Template) -> list[Element]:
    """Return the elements that start a repeating class with static text. After an article, these are comments."""
    block_classes = (
        template.classes.get(template.class_of(block.token)) for block in page.blocks
    )
    start_tokens = {
        eq_class["tokens"][0]
        for eq_class in block_classes
        if eq_class and eq_class["repeats"]
    }
    return [
        element
        for element in page.elements
        if element.role in start_tokens and element.tag in _RECORD_TAGS
    ]


@dataclass(frozen=True)
class _Layout:
    """A page with its data size per role, both typical for the host (``usual``) and on this page (``own``)."""

    page: Page
    template: Template
    usual: Counter
    own: Counter
    title: Block | None

    def article_elements(self) -> list[Element]:
        """Descend from the body to the deepest same-role containers that hold the article."""
        title_ancestors = _with_ancestors([self.title.element] if self.title else [])
        current = self.page.elements[:1]
        min_size = _MINOR_SHARE * self.usual[current[0].role]
        landmarks = [
            element
            for element in self.page.elements
            if element.kind in ("article", "main")
        ]
        if titled := [
            element
            for element in landmarks
            if element.kind == "article" and element in title_ancestors
        ]:
            return titled[:1]
        landmark_ancestors = _with_ancestors(
            element for element in landmarks if self.usual[element.role] > min_size
        )
        while current[0].kind != "article" and (parts := self._parts(current)):
            landmark_part = next(
                (part for part in parts if not landmark_ancestors.isdisjoint(part)),
                None,
            )
            titled = next(
                (part for part in parts if not title_ancestors.isdisjoint(part)), None
            )
            if landmark_part:
                current = landmark_part
            elif (
                titled
                and self._is_article_with_title(titled, parts, current)
                and self._has_fixed_place(titled[0])
            ):
                current = titled
            elif self._is_dominant(parts[0], current, titled) and self._has_fixed_place(
                parts[0][0]
            ):
                current = parts[0]
            else:
                break
        return current

    def _parts(self, elements: list[Element]) -> list[list[Element]]:
        """Group the elements' child containers by role, in descending order of typical text size."""
        by_role = defaultdict(list)
        for child in (
            child
            for element in elements
            for child in element.children
            if child.tag not in _FRAGMENT_TAGS
        ):
            by_role[child.role].append(child)
        return [
            by_role[role]
            for role in sorted(by_role, key=lambda role: -self.usual[role])
        ]

    def _loose(self, elements: list[Element], sizes: Counter) -> float:
        """Return the text size of same-role elements, excluding their child containers."""
        return sizes[elements[0].role] - sum(
            sizes[part[0].role] for part in self._parts(elements)
        )

    def _is_article_with_title(
        self, titled: list[Element], parts: list[list[Element]], parent: list[Element]
    ) -> bool:
        """Check that ``titled`` is more than a title or a lead-in to longer text, ignoring adjacent record lists."""
        other_sizes = (
            self._loose(other, self.usual)
            for other in (parent, *parts)
            if other is not titled
        )
        return self.own[titled[0].role] > len(self.title.text) and self.usual[
            titled[0].role
        ] > max(other_sizes)

    def _is_dominant(
        self, part: list[Element], parent: list[Element], titled: list[Element] | None
    ) -> bool:
        """Check whether a part holds most of its parent's text and omits little of the article besides the title."""
        omitted_size = self._loose(parent, self.own) + (
            self.own[titled[0].role] if titled else 0
        )
        if self.title and (titled or self.title.element.parent in parent):
            if not titled and parent[0].parent:
                # The title's direct parent is the article, unless that parent is the body.
                return False
            omitted_size -= len(self.title.text)
        has_most_text = (
            self.usual[part[0].role] > _DOMINANT_SHARE * self.usual[parent[0].role]
        )
        return has_most_text and omitted_size <= _MINOR_SHARE * self.own[parent[0].role]

    def _has_fixed_place(self, element: Element) -> bool:
        """Return False if the element is one of a variable number of similar siblings, such as article sections."""
        roles = {
            sibling.role
            for sibling in element.parent.children
            if sibling.kin == element.kin
        }
        classes = {self.template.class_of(role) for role in roles}
        return len(roles) == 1 or (len(classes) == 1 and None not in classes)


def _with_descendants(page: Page, elements: Iterable[Element]) -> set[Element]:
    found = set(elements)
    for element in page.elements if found else ():
        if element.parent in found:
            found.add(element)
    return found


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    found = set()
    for element in elements:
        while element and element not in found:
            found.add(element)
            element = element.parent
    return found
