-- Approved codes per division with warehouse units and whole cases.
SELECT division, code, display_size, item_group, store_price, on_hand, case_size, cases FROM approved
