SELECT * EXCLUDE (buying_type, impression_device, placement, unique_inline_link_clicks_ctr),
       unique_inline_link_clicks_ctr AS unique_inline_link_click_ctr
FROM insights
