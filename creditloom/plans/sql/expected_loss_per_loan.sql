SELECT loan_id, estimate_id, pd, lgd, ead, loss AS expected_loss FROM {{priced}}
