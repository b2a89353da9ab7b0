-- Per post: lexicon keywords that occur in at least one description trigram.
SELECT post_id,
       list_sort(list_filter(
           ['nội thất','nhà bếp','tủ','ban công','cửa sổ','có sân','wifi','thang máy',
            'máy lạnh','mặt tiền','hẻm','gần','thương lượng','ưu tiên','hợp đồng'],
           lambda k: len(list_filter(trigrams, lambda g: contains(g, lower(k)))) > 0)) AS amenities
FROM description_trigrams
