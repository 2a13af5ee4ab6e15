-- A title's positive tokens, negative tokens, positive substrings and negative substrings.
[
    len(list_filter(@title_tokens, lambda t: list_contains(@positive_english, t))),
    len(list_filter(@title_tokens, lambda t: list_contains(@negative_english, t))),
    len(list_filter(@positive_chinese, lambda word: contains(title, word))),
    len(list_filter(@negative_chinese, lambda word: contains(title, word)))
]::INT[]
