"""Declared schemas of the export tables, so reads never infer types."""

USERS = ("id BIGINT, reputation STRING, creation_date STRING, display_name STRING, "
         "last_access_date STRING, website_url STRING, location STRING, about_me STRING, "
         "views INT, up_votes INT, down_votes INT, account_id BIGINT")
COMMENTS = ("id BIGINT, post_id BIGINT, score INT, text STRING, creation_date STRING, "
            "user_id BIGINT, user_display_name STRING")
POST_DUMP_LINES = "line_no BIGINT, line STRING"
READING_LINES = "line_no BIGINT, line STRING"
KEYED_LINES = "line_no BIGINT, file STRING, line STRING"
HOT_WORDS = "word STRING"
VOTES = ("id BIGINT, post_id BIGINT, vote_type_id INT, creation_date STRING, user_id BIGINT, "
         "bounty_amount INT")

TABLES = {
    "forum_users": USERS,
    "forum_comments": COMMENTS,
    "post_dump_lines": POST_DUMP_LINES,
    "reading_lines": READING_LINES,
    "keyed_lines": KEYED_LINES,
    "hot_words": HOT_WORDS,
    "forum_votes": VOTES,
}

USER_COLUMNS = [c.split()[0] for c in USERS.split(", ")]
COMMENT_COLUMNS = [c.split()[0] for c in COMMENTS.split(", ")]
