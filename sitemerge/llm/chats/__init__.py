"""Chat formatting: infer reply links from quotes, sort messages in thread order and strip quoted text."""

from sitemerge.llm.chats.threads import format_conversations, thread_messages

__all__ = ["format_conversations", "thread_messages"]
