WITH review_facts AS {{current_facts}}
SELECT * FROM {{review}}
