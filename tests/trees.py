"""A simple, slow reference element tree built on `html.parser` to verify HTML extraction."""

from collections.abc import Iterator
from html.parser import HTMLParser

VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "wbr",
}


class Element:
    def __init__(self, tag: str = "", attributes: dict | None = None):
        self.tag = tag
        self.attributes = attributes or {}
        self.children = []

    def all(self, tag: str, css_class: str | None = None) -> Iterator["Element"]:
        for child in self.children:
            if isinstance(child, Element):
                classes = child.attributes.get("class", "").split()
                if child.tag == tag and (css_class is None or css_class in classes):
                    yield child
                yield from child.all(tag, css_class)

    def find(self, tag: str, css_class: str | None = None, index: int = 0) -> "Element":
        matches = list(self.all(tag, css_class))
        return matches[index] if index < len(matches) else MISSING_ELEMENT

    @property
    def text(self) -> str | None:
        if self is MISSING_ELEMENT:
            return None
        return "".join(
            child if isinstance(child, str) else child.text for child in self.children
        )


MISSING_ELEMENT = Element()


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.open = [Element()]

    def handle_starttag(self, tag, attributes):
        element = Element(tag, {name: value or "" for name, value in attributes})
        self.open[-1].children.append(element)
        if tag not in VOID_TAGS:
            self.open.append(element)

    def handle_endtag(self, tag):
        if any(element.tag == tag for element in self.open):
            while self.open.pop().tag != tag:
                pass

    def handle_data(self, data):
        if self.open[-1].tag not in ("script", "style"):
            self.open[-1].children.append(data)


def parse_html(html: str | None) -> Element:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.open[0]


def scrape_rooms(pages: list[dict]) -> list[dict]:
    """Extract rooms as listing sheet rows from HTTP 200 pages, deduplicating pages by ID."""
    rooms = []
    for page in {
        page["page_id"]: page for page in pages if page["status"] == 200
    }.values():
        page_rooms = [
            _extract_room_fields(page, building, room)
            for building in parse_html(page["html"]).all("div", "cassetteitem")
            for room in building.all("tr", "js-cassette_link")
        ]
        rooms += [
            {**page, "room_pos": pos, **fields} for pos, fields in enumerate(page_rooms)
        ]
    return rooms


def _extract_room_fields(page: dict, building: Element, room: Element) -> dict:
    def format_or_none(template: str, value: str | None) -> str | None:
        return None if value is None else template.format(value)

    image_formula = '=IMAGE("{}")'
    building_details = building.find("li", "cassetteitem_detail-col3")
    photo = building.find("img", "js-linkImage")
    link = room.find("a", "js-cassette_link_href")
    return {
        "updated_on": page["run_date"].strftime("%Y/%m/%d"),
        "building_image": format_or_none(image_formula, photo.attributes.get("rel")),
        "address": building.find("li", "cassetteitem_detail-col1").text,
        "station_walk": building.find("div", "cassetteitem_detail-text").text,
        "building_age": building_details.find("div").text,
        "floors": building_details.find("div", index=1).text,
        "floor_plan_image": format_or_none(
            image_formula, room.find("img").attributes.get("rel")
        ),
        "rent": room.find("span", "cassetteitem_other-emphasis").text,
        "admin_fee": room.find("span", "cassetteitem_price--administration").text,
        "deposit": room.find("span", "cassetteitem_price--deposit").text,
        "key_money": room.find("span", "cassetteitem_price--gratuity").text,
        "layout": room.find("span", "cassetteitem_madori").text,
        "floor_area": room.find("span", "cassetteitem_menseki").text,
        "detail_url": format_or_none(
            "https://rooms.example{}", link.attributes.get("href")
        ),
        "favorite": False,
    }
