SELECT * FROM current_billing_lines WHERE billing_type = 'G2'
