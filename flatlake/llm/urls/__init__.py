"""URL filtering with allow and block rules on host and path, using only native Spark operators."""

from flatlake.llm.urls.filtering import ALLOW, BLOCK, Rule, judge_urls, rule_table

__all__ = ["ALLOW", "BLOCK", "Rule", "judge_urls", "rule_table"]
