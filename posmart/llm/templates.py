"""Match a host's template (token equivalence classes) to a page and extract the article from its content slots."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Mapping
from itertools import accumulate
from typing import NamedTuple

from posmart.llm.markup import CONTAINER_TAGS, PARAGRAPH_TAGS, Element, Page, Token

# Down-weight text in repeated containers (e.g. comments and teasers), which is less likely to be the article.
_REPEATED_WEIGHT = 0.25
# Boost text inside an <article> or <main> element.
_LANDMARK_WEIGHTS = {"article": 1000.0, "main": 30.0}


class ClassMembership(NamedTuple):
    """A token's position (``rank``) in its equivalence class and its mean ``prose`` character count per page."""

    class_id: int
    rank: int
    size: int
    support: int
    prose: int


Template = Mapping[int, ClassMembership]


def find_valid_classes(page: Page, template: Template) -> dict[int, int]:
    """Return the occurrence count of each equivalence class that is valid on the page.

    A class is valid if its tokens always appear in rank order and each occurrence is either disjoint
    from those of other classes or nested between two of their adjacent tokens. When two classes
    cross, the one with lower page support is discarded as spurious.
    """
    memberships = [
        template[token.key] for token in page.tokens if token.key in template
    ]
    counts = Counter()
    last_seen = {}
    invalid_ids = set()
    for member in memberships:
        if member.rank != counts[member.class_id] % member.size:
            invalid_ids.add(member.class_id)
        counts[member.class_id] += 1
        last_seen[member.class_id] = member
    invalid_ids.update(
        member.class_id
        for member in last_seen.values()
        if not 0 < member.rank == member.size - 1
    )
    while (
        crossing_id := _find_weaker_crossing_class(
            [m for m in memberships if m.class_id not in invalid_ids]
        )
    ) is not None:
        invalid_ids.add(crossing_id)
    return {
        class_id: counts[class_id] // member.size
        for class_id, member in last_seen.items()
        if class_id not in invalid_ids
    }


def find_boilerplate(page: Page) -> set[Element]:
    """Return the elements flagged as boilerplate and their descendants.

    The flag is ignored on wrappers: elements that contain an <h1> or <main> and most of the page's non-link text.
    """
    cum_chars = [
        0,
        *accumulate(
            0 if token.element.is_link else len(token.text) for token in page.tokens
        ),
    ]
    cum_landmarks = [
        0,
        *accumulate(token.element.name in ("h1", "main") for token in page.tokens),
    ]
    boilerplate = set()
    for element in page.elements:
        start, end = element.start, element.end
        is_wrapper = (
            cum_landmarks[end] > cum_landmarks[start]
            and 2 * (cum_chars[end] - cum_chars[start]) > cum_chars[-1]
        )
        if element.parent in boilerplate or element.is_furniture and not is_wrapper:
            boilerplate.add(element)
    return boilerplate


def get_main_text(page: Page, template: Template) -> str:
    """Return the article text in document order, with whitespace collapsed."""
    return _FittedPage(page, template).article()


class _FittedPage:
    """A page matched to its host's template. ``fixed`` holds the keys of the template's text tokens."""

    def __init__(self, page: Page, template: Template):
        self.page, self.template = page, template
        self.classes = find_valid_classes(page, template)
        self.furniture = find_boilerplate(page)
        self.texts = [
            t
            for t in page.tokens
            if t.text and t.key and t.element not in self.furniture
        ]
        # Text-only classes are quotations; a class must include markup to count as template.
        markup_class_ids = {
            template[e.role].class_id
            for e in page.elements
            if self._occurrences(e.role)
        }
        self.fixed = {
            key
            for key, _, _ in self.texts
            if key in template and template[key].class_id in markup_class_ids
        }

    def article(self) -> str:
        article_tokens, headline = self._article_around(self._fullest_slot())
        excluded_keys = set() if self._is_copy(article_tokens, headline) else self.fixed
        content_blocks = {
            element.block
            for _, element, _ in article_tokens
            if not element.is_link or element.block.name in PARAGRAPH_TAGS
        }
        parts = []
        for position, (key, element, text) in enumerate(self.page.tokens):
            if not text:
                parts.append(" " if key else "")
            elif headline and headline.holds(position):
                parts.append(text)
            elif (
                element.block in content_blocks
                and element not in self.furniture
                and key not in excluded_keys
            ):
                parts.append(text)
        return " ".join("".join(parts).split())

    def _occurrences(self, key: int) -> int:
        return (
            self.classes.get(self.template[key].class_id, 0)
            if key in self.template
            else 0
        )

    def _fullest_slot(self) -> Element:
        """Return the non-repeating container that scores highest on page-level and host-level text length."""
        page, template = self.page, self.template
        role_counts = Counter(
            element.role for element in page.elements if element.block is element
        )
        slots: dict[Element, tuple[Element, float]] = {page.root: (page.root, 1.0)}
        for element in (
            element for element in page.elements if element.name in CONTAINER_TAGS
        ):
            slot, weight = slots[element.parent.container]
            # Fall back to this page's role count if the container has no valid template class.
            if (self._occurrences(element.role) or role_counts[element.role]) == 1:
                slots[element] = element, weight * _LANDMARK_WEIGHTS.get(
                    element.name, 1
                )
            else:
                slots[element] = slot, weight * _REPEATED_WEIGHT

        char_counts: Counter[tuple[Element, float, int]] = Counter()
        for key, element, text in self.texts:
            if not element.is_link:
                support = template[key].support if key in self.fixed else 1
                char_counts[*slots[element.container], element.role] += (
                    len(text) / support
                )
        scores: dict[Element, float] = defaultdict(float)
        for (slot, weight, role), page_chars in char_counts.items():
            scores[slot] += weight * math.sqrt(
                page_chars * (template[role].prose if role in template else page_chars)
            )
        return max(scores, key=scores.get, default=page.root)

    def _article_around(self, slot: Element) -> tuple[list[Token], Element | None]:
        """Return the text tokens and headline of the article whose largest part is ``slot``."""
        ancestors = [slot]
        while ancestors[-1].parent:
            ancestors.append(ancestors[-1].parent)
        headlines = [
            element
            for element in self.page.elements
            if element.name == "h1" and element.start < slot.end
        ]
        if article := next(
            (element for element in ancestors if element.name == "article"), None
        ):
            return self._texts_in(article), next(
                (h1 for h1 in headlines if article.holds(h1.start)), None
            )
        main = next((element for element in ancestors if element.name == "main"), None)
        landmark = main or slot
        candidates = [
            h1
            for h1 in headlines
            if h1 not in self.furniture or landmark.parent and landmark.holds(h1.start)
        ]
        headline = next(
            (h1 for h1 in reversed(candidates) if not self._is_fixed(h1)), None
        )
        if main or not slot.parent:
            return self._texts_in(landmark), headline
        return self._texts_of_parts(ancestors[:-1], headline), headline

    def _texts_in(self, element: Element) -> list[Token]:
        return [token for token in self.texts if element.holds(token.element.start)]

    def _texts_of_parts(
        self, ancestors: list[Element], headline: Element | None
    ) -> list[Token]:
        """Return the text tokens of an article outside any landmark, given its top-scoring slot and that slot's ancestors.

        Includes sibling sections, everything from the headline to a main part under the same parent, and
        later siblings with that part's label. Unless the parent is the page root, also includes all
        paragraphs from the headline onward and the elements that directly contain paragraphs.
        """
        root = self.page.root
        article_start = headline.start if headline else 0
        main_part = next(
            (element for element in reversed(ancestors) if element.name == "section"),
            ancestors[0],
        )
        if headline and not main_part.parent.holds(article_start):
            main_part = next(
                (
                    element
                    for element in ancestors[:-1]
                    if element.parent.holds(article_start)
                ),
                main_part,
            )
        common_parent = main_part.parent
        has_sibling_headline = (
            headline is not None
            and common_parent.holds(article_start)
            and not main_part.holds(article_start)
        )
        paragraph_containers = {
            element.container
            for _, element, _ in self.texts
            if element.block.name in PARAGRAPH_TAGS
        }

        def is_article_part(sibling: Element) -> bool:
            if sibling is main_part or sibling.name == main_part.name == "section":
                return True
            is_under_headline = has_sibling_headline and (
                sibling.start < main_part.start or sibling.label == main_part.label
            )
            is_prose = common_parent is not root and (
                sibling.name not in CONTAINER_TAGS or sibling in paragraph_containers
            )
            return article_start <= sibling.end and (is_under_headline or is_prose)

        article_elements = {common_parent} - {root}
        for element in self.page.elements:
            if (
                is_article_part(element)
                if element.parent is common_parent
                else element.parent in article_elements
            ):
                article_elements.add(element)
        return [token for token in self.texts if token.element in article_elements]

    def _is_fixed(self, element: Element) -> bool:
        tokens = self.page.tokens[element.start : element.end]
        return all(key in self.fixed for key, _, text in tokens if key and text)

    def _is_copy(self, article_tokens: list[Token], headline: Element | None) -> bool:
        """Return whether text shared with other pages is a duplicated article rather than template text.

        The shared text must make up most of the article, have no page-specific headline, and be longer
        than the host's mean text length for every slot that is empty on this page.
        """
        shared_chars = sum(
            len(token.text) for token in article_tokens if token.key in self.fixed
        )
        if (
            2 * shared_chars <= sum(len(token.text) for token in article_tokens)
            or headline
            and not self._is_fixed(headline)
        ):
            return False
        filled_roles = {token.element.role for token in self.texts}
        return all(
            member.prose < shared_chars
            for role, member in self.template.items()
            if role not in filled_roles
        )


def _find_weaker_crossing_class(memberships: list[ClassMembership]) -> int | None:
    open_classes: list[ClassMembership] = []
    for member in memberships:
        if member.rank == 0:
            open_classes.append(member)
        elif member.class_id != open_classes[-1].class_id:
            return min(
                member, open_classes[-1], key=lambda m: (m.support, m.size, m.class_id)
            ).class_id
        if member.rank == member.size - 1:
            open_classes.pop()
    return None
